"""Exact byte-level BPE encoding and decoding in linear time.

BPE output has a local property: a token sequence is the right one exactly when
each adjacent pair is what BPE makes of that pair's own bytes. So the encoder
takes the longest token at each position, checks it against the token before,
and steps back when nothing fits, instead of merging bytes again and again.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.workers import give_back, kept

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text into words that the split pattern never reaches across.
WORD_PATTERN = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Words of each half of a worker's memory, and token pairs that it remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 500_000


class ByteBpe(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self._tokens: dict[int, bytes] = {}
        for line in rank_file.splitlines():
            token, rank = line.split()
            self._tokens[int(rank)] = base64.b64decode(token)
        self._ranks = {token: rank for rank, token in self._tokens.items()}
        self._packed = {token: struct.pack("<I", rank) for token, rank in self._ranks.items()}
        self._older: dict[str, bytes] = {}
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            self._matcher.add_word(token.decode("latin-1"), token)
        self._matcher.make_automaton()
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._words = re.compile(WORD_PATTERN).findall

    def _longest_prefix(self, token: bytes) -> bytes | None:
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ranks), None)

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes this one (or more, if merging never makes it)."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self._ranks.get(a + b, len(self._ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is merged, each with the rank of the merge that ends it."""
        edge = self._edges.get((token, right))
        if edge is None:
            if len(token) == 1:
                edge = [(token, float("inf"))]
            else:
                inner = self._edge(self._halves(token)[-1 if right else 0], right)
                edge = [*inner[:-1], (inner[-1][0], self._ranks[token]), (token, float("inf"))]
            self._edges[token, right] = edge
        return edge

    def _fit(self, left: bytes, right: bytes) -> bool:
        """Whether BPE splits the joined bytes of two tokens into these two.

        It does unless a merge across their border ever ranks before the next
        merges on both sides; of equal ranks the leftmost merges first.
        """
        lefts, rights = self._edge(left, True), self._edge(right, False)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self._ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _search(self, data: bytes) -> list[bytes]:
        longest = [b""] * len(data)
        for last, token in self._matcher.iter(data.decode("latin-1")):
            longest[last - len(token) + 1] = token  # matches come by their ends, so the longest is written last
        found: list[bytes] = []
        pairs, dead_ends = self._pairs, set()
        at, token = 0, longest[0]
        while True:
            while token is not None:
                if at + len(token) not in dead_ends:
                    if not found:
                        break
                    pair = found[-1], token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._fit(*pair)
                    if fits:
                        break
                token = self._shorter[token]
            if token is None:
                dead_ends.add(at)
                token = found.pop()
                at -= len(token)
                continue
            found.append(token)
            at += len(token)
            if at == len(data):
                return found
            token = longest[at]

    def _encode(self, word: str) -> bytes:
        letters = word[1:] if word[0] == " " else word
        tokens: list[bytes] = []
        for piece in (word,) if letters.isalpha() else self._pieces(word):
            data = piece.encode()
            tokens += [data] if data in self._ranks else self._search(data)
        return b"".join(map(self._packed.__getitem__, tokens))

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._older.pop(word, None) or self._encode(word)
        return ids

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.__getitem__, self._words(text)))
        if len(self) > REMEMBERED_WORDS:
            # Words that come again move back from the older half.
            self._older = dict(self)
            self.clear()
        if len(self._pairs) > REMEMBERED_PAIRS:
            self._pairs.clear()
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coder(rank_file: bytes) -> ByteBpe:
    return kept(("byte-bpe", rank_file), lambda: ByteBpe(rank_file))


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: str | Column, ranks: bytes) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Strings that name special tokens are
    ordinary text. The vocabulary is sent to each executor once.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        coder = _coder(shared.value)
        return pd.Series([coder.encode(value) if value else b"" for value in texts], dtype=object)

    return ids(text)


def _coded(coder: ByteBpe, texts: pa.Array) -> pa.StructArray:
    """Ids and decoded bytes of many texts. Only one text at a time is held as Python objects."""
    columns, ends = (bytearray(), bytearray()), np.zeros((2, len(texts) + 1), np.int32)
    for place, text in enumerate(texts, 1):
        ids = coder.encode(text.as_py() or "")
        for column, end, value in zip(columns, ends, (ids, coder.decode(ids))):
            column += value
            end[place] = len(column)
    arrays = [pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(end), pa.py_buffer(column)]) for column, end in zip(columns, ends)]
    return pa.StructArray.from_arrays(arrays, ["ids", "decoded"])


def round_trip(spark: SparkSession, text: str | Column, ranks: bytes) -> Column:
    """A struct of a text's ``ids``, as from ``encode``, and the bytes that they decode to, ``decoded``.

    One call does both: Spark would encode a text twice to return its ids and decode them too.
    Null and empty texts give no ids and no bytes.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value)
        for texts in batches:
            yield _coded(coder, texts)
            give_back()

    return coded(text)


def decode(spark: SparkSession, ids: str | Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null where the ids are null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(values: pd.Series) -> pd.Series:
        coder = _coder(shared.value)
        return pd.Series([None if value is None else coder.decode(value) for value in values], dtype=object)

    return decoded(ids)
