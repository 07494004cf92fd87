"""Word-piece token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie. Every trie node stores where matching goes on
when the next character does not fit (its failure link) and how many pieces are
complete by then, so a word is counted in one pass and no piece is ever built.
A character that no piece covers counts as its bytes in UTF-8, and matching goes on after it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm.workers import kept

#: Marks a piece that starts a word; other pieces continue one.
WORD_START = "▁"
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

_START, _INSIDE, _NOWHERE = 0, 1, -1


class PieceCounter(dict):
    """Maps a word to its number of pieces, and of bytes where no piece fits."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self._next: list[dict[str, int]] = [{}, {}]
        ends = set()
        # The tokens of the mark itself, where no longer piece starts the word.
        marks = len(WORD_START.encode())
        for piece in pieces:
            if piece == WORD_START:
                marks = 1
            node, rest = (_START, piece[1:]) if piece.startswith(WORD_START) else (_INSIDE, piece)
            for char in rest:
                node = self._next[node].setdefault(char, len(self._next))
                if node == len(self._next):
                    self._next.append({})
            if rest:
                ends.add(node)
        self._link_failures(ends, marks)

    def _link_failures(self, ends: set[int], marks: int) -> None:
        size = len(self._next)
        self._fail, self._popped = [_NOWHERE] * size, [0] * size
        self._fail[_START], self._popped[_START] = _INSIDE, marks
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self._next[parent].items():
                queue.append(node)
                if node in ends:
                    self._fail[node], self._popped[node] = _INSIDE, 1
                    continue
                back, popped = self._fail[parent], self._popped[parent]
                while back != _NOWHERE and char not in self._next[back]:
                    popped += self._popped[back]
                    back = self._fail[back]
                if back == _NOWHERE:
                    self._fail[node], self._popped[node] = _INSIDE, popped + len(char.encode())
                else:
                    self._fail[node], self._popped[node] = self._next[back][char], popped

    def __missing__(self, word: str) -> int:
        self[word] = count = self._count(word)
        return count

    def _count(self, word: str) -> int:
        node, count = _START, 0
        for char in word:
            while char not in self._next[node] and node != _INSIDE:
                count += self._popped[node]
                node = self._fail[node]
            if char in self._next[node]:
                node = self._next[node][char]
            else:
                count += len(char.encode())
        while node != _INSIDE:
            count += self._popped[node]
            node = self._fail[node]
        return count


def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    return kept(("pieces", pieces), lambda: PieceCounter(pieces))


def read_pieces(model_path: str) -> tuple[str, ...]:
    """The ordinary pieces of a sentencepiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return tuple(
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    )


def token_count(spark: SparkSession, text: str | Column, pieces: tuple[str, ...]) -> Column:
    """A struct of ``n_words`` (runs without white space) and ``n_tokens`` (their pieces).

    Null and blank texts have no words and no tokens. The vocabulary is sent
    to each executor once; its size does not depend on the data.
    """
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(shared.value)
        rows = []
        for value in texts:
            words = value.split() if value else []
            rows.append((len(words), sum(map(counter.__getitem__, words))))
            if len(counter) > REMEMBERED_WORDS:
                counter.clear()
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return count(text)
