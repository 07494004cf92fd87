"""Groups the spelling variants of the words of a corpus.

Two words are near each other if one inserted, deleted or replaced character turns
the one into the other. A rare word that is near a much more frequent one is taken
as a variant of it.

Words are compared in dense blocks: matrices of their code points, padded to one
width, give the length of the common start and the common end of each pair, and
together these cover all but one character of the longer word if a single edit
parts the two. Only words that agree outside a piece of ``PIECE`` characters come
into one block. An edit lies in one piece, so no pair is missed, and a block holds no
more words than there are ways to fill the piece, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.storage import saved

#: Characters of a piece. Words of over ``PIECE * MOST_PIECES`` characters have longer pieces instead of more.
PIECE, MOST_PIECES = 2, 32
#: Code points compared at once in a task.
BLOCK_CELLS = 4_000_000


def _block_keys(word: str) -> Column:
    """Blocks of a word: the length of the longer word of a pair, the piece, and a hash of the rest."""

    def keys(longer: Column) -> Column:
        size = F.greatest(F.lit(PIECE), F.ceil(longer / MOST_PIECES)).cast("int")

        def key(piece: Column) -> Column:
            start = piece * size
            after = F.greatest(longer - start - size, F.lit(0))
            rest = F.xxhash64(longer, piece, F.substring(word, F.lit(1), start), F.right(F.col(word), after))
            return F.struct(longer.alias("longer"), piece.alias("piece"), rest.alias("rest"))

        return F.transform(F.sequence(F.lit(0), F.floor((longer - 1) / size).cast("int")), key)

    length = F.char_length(word)
    return F.concat(keys(length), keys(length + 1))


def _code_points(words: list[str], width: int, right: bool) -> np.ndarray:
    """A matrix with a word in each row, padded before it or after it."""
    padded = "".join(word.rjust(width, "\0") if right else word.ljust(width, "\0") for word in words)
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters from the left agree in each row."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _single_edits(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The near pairs in sorted rows of whole blocks that share the longer length."""
    longer = int(rows["longer"].iloc[0])
    size = max(PIECE, -(-longer // MOST_PIECES))
    words, lengths = rows["word"].to_numpy(object), rows["word"].str.len().to_numpy()
    # Blocks are told apart by number; pairs are rows of the table and of the table moved on by ``step``.
    block = rows.groupby(["piece", "rest"], sort=False).ngroup().to_numpy()
    piece = rows["piece"].to_numpy()
    cells = max(1, BLOCK_CELLS // longer)
    for step in range(1, len(rows)):
        left = np.flatnonzero(block[:-step] == block[step:])
        if not len(left):
            return
        left = left[np.maximum(lengths[left], lengths[left + step]) == longer]
        for at in range(0, len(left), cells):
            a, b = left[at : at + cells], left[at : at + cells] + step
            start = _common(_code_points(list(words[a]), longer, False), _code_points(list(words[b]), longer, False))
            end = _common(_code_points(list(words[a]), longer, True)[:, ::-1], _code_points(list(words[b]), longer, True)[:, ::-1])
            # A pair can share several blocks. It counts in the one whose piece holds its first difference.
            near = (start + end >= longer - 1) & (start < longer) & (start // size == piece[a])
            a, b = a[near], b[near]
            if len(a):
                yield pd.DataFrame({"word": words[np.r_[a, b]], "near": words[np.r_[b, a]], "near_n": rows["n"].to_numpy()[np.r_[b, a]]})


def _near_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares sorted rows, keeping those of an unfinished block for the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows.iloc[-1]
        open_block = (rows["longer"] == last["longer"]) & (rows["piece"] == last["piece"]) & (rows["rest"] == last["rest"])
        rest = rows[open_block]
        for _, same in rows[~open_block].groupby("longer", sort=False):
            yield from _single_edits(same)
    if rest is not None and len(rest):
        yield from _single_edits(rest)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that a single edit parts, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct, non-null values in ``word`` and their frequency in ``n``.
    """
    keyed = words.select("word", "n", F.explode(_block_keys("word")).alias("key")).select("word", "n", "key.*")
    blocks = keyed.repartition("longer", "piece", "rest").sortWithinPartitions("longer", "piece", "rest")
    return blocks.mapInPandas(_near_pairs, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: float = 10) -> DataFrame:
    """The form and the root of each word.

    A word's ``form`` is its most frequent near word (of several, the first in code-point
    order), if that is at least ``ratio`` times as frequent, and ``form_n`` its frequency.
    ``root`` is where following the forms ends: the word itself if it has none. Also
    returns ``n`` and the number of near words, ``n_near``. An empty table gives an empty result.
    """
    words = saved(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    frequent = -F.col("best.least") >= ratio * F.col("n")
    forms = saved(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.least")).alias("form_n"),
        ),
        "forms",
    )
    # A form is more frequent than its word by ``ratio``, so chains are short; each round halves them.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        roots = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
