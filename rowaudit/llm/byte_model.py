"""Scores texts by prediction by partial matching over bytes.

The model is a trie of byte contexts, stored as a table: how often each byte
followed each context of up to ``ORDER`` bytes in the training texts. A byte that
never followed its whole context escapes to the context without its first byte, and
so on. The chance to escape is estimated from the number of different bytes that
followed (method C), and bytes which the longer context has ruled out by then are
left out of the counts. So the probabilities of all bytes after a context add up to 1.

The trie grows with the corpus and is never sent whole to a task. The texts are
dealt into blocks. Each block asks for the few contexts and words that occur in it,
and these meet its texts again with their costs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowaudit.llm.storage import saved
from rowaudit.llm.workers import give_back

#: Bytes of the longest context; 7 at most, so that a context and its next byte fit a long.
ORDER = 5
#: Bytes of the texts of a block, about. Larger blocks ask for fewer costs in all, but need more memory.
BLOCK_BYTES = 3 * 2**23
#: Bytes of text whose contexts a task counts at once.
SLICE_BYTES = 2**20
#: Rows that a task hands on together.
ROWS_AT_ONCE = 2**18
#: Ends a text, and fills the context at its start. No word holds it.
END = b"\n"

SCORES = "id {id}, learn boolean, n_tokens long, n_known long, base_score double, score double"


def _words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _grams(words: Iterable[list[bytes]], order: int) -> np.ndarray:
    """Each byte of some texts and of their ends, with the ``order`` bytes before it, as one number."""
    texts = [b" ".join(text) + END for text in words]
    buffer = np.frombuffer(b"".join(END * order + text for text in texts), np.uint8)
    coded = np.ones(len(buffer), bool)
    starts = np.cumsum([0] + [order + len(text) for text in texts[:-1]])
    coded[(starts[:, None] + np.arange(order)).ravel()] = False
    grams = np.zeros(len(buffer) - order, np.int64)
    for back in range(order, -1, -1):
        grams = grams << 8 | buffer[order - back : len(buffer) - back]
    return grams[coded[order:]]


def _slices(texts: Iterable[str | None]) -> Iterable[list[list[bytes]]]:
    """The words of the texts, in lists of bounded size unless one text is longer."""
    found, size = [], 0
    for text in texts:
        found.append(_words(text))
        size += len(text or "")
        if size >= SLICE_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


class _Counts:
    """Adds up how often numbers occur, holding few more than the distinct ones."""

    def __init__(self) -> None:
        self.waiting = [(np.empty(0, np.int64), np.empty(0, np.int32))]

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        self.waiting.append((keys, times.astype(np.int32)))
        if sum(len(keys) for keys, _ in self.waiting[1:]) > max(2**20, len(self.waiting[0][0]) // 2):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, times = (np.concatenate(parts) for parts in zip(*self.waiting, strict=True))
        self.waiting.clear()
        order = np.argsort(keys)
        keys = keys[order]
        times = times[order]
        del order
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
        self.waiting.append((keys[starts], np.add.reduceat(times, starts, dtype=np.int32) if len(keys) else times))
        return self.waiting[0]


def _count_block(order: int):
    """Distinct words and grams of a block, with how often they occur in its training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        grams = _Counts()
        for batch in batches:
            block = batch["block"][0]
            for learn in (True, False):
                chosen = batch["text"].filter(pc.equal(batch["learn"], learn))
                for texts in _slices(text.as_py() for text in chosen):
                    keys, times = np.unique(_grams(texts, order), return_counts=True)
                    grams.add(keys, times if learn else np.zeros_like(times))
                    for text in texts:
                        # The end of a text counts as an empty word.
                        text.append(b"")
                        if learn:
                            words.update(text)
                        else:
                            words.update(dict.fromkeys(text, 0))

        def rows(word: pa.Array, gram: pa.Array, n: Iterable[int]) -> pa.RecordBatch:
            return pa.record_batch([pa.repeat(block, len(word)), word, gram, pa.array(n, pa.int64())], ["block", "word", "gram", "n"])

        yield rows(pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), list(words.values()))
        del words
        keys, times = grams.merged()
        for start in range(0, len(keys), ROWS_AT_ONCE):
            part = pa.array(keys[start : start + ROWS_AT_ONCE])
            yield rows(pa.nulls(len(part), pa.binary()), part, times[start : start + ROWS_AT_ONCE].astype(np.int64))
        del grams, keys, times
        give_back()

    return count


def _lookup(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the values of many keys at once; all of them must be among ``keys``.

    A hash table of one key a slot finds most. Keys whose slot another one took are searched for.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    bits = max(1, int(len(keys)).bit_length() + 2)

    def slots(wanted: np.ndarray) -> np.ndarray:
        return (wanted.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    taken = np.zeros(2**bits, np.int32)
    taken[slots(keys)] = np.arange(len(keys))

    def find(wanted: np.ndarray) -> np.ndarray:
        at = taken[slots(wanted)]
        others = np.flatnonzero(keys[at] != wanted)
        at[others] = np.searchsorted(keys, wanted[others])
        return values[at]

    return find


def _score_block(order: int, tokens: int, kinds: int, schema: pa.Schema):
    """Scores the texts of a block with the counts of its words and the costs of its grams, in columns of ``schema``."""

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        is_word = pc.is_valid(values["word"])
        counts = dict(zip(values["word"].filter(is_word).to_pylist(), values["value"].filter(is_word).to_pylist(), strict=True))
        is_gram = pc.invert(is_word)
        cost_of = _lookup(values["gram"].filter(is_gram).to_numpy(), values["value"].filter(is_gram).to_numpy())
        rows = []
        for text in texts["text"]:
            words = _words(text.as_py())
            cost = cost_of(_grams([words], order)).sum()
            seen = np.array([counts[word] for word in [*words, b""]])
            rows.append((len(seen), int((seen > 0).sum()), np.log10((seen + 1) / (tokens + kinds + 1)).sum(), cost))
        found = texts.select(["id", "learn"])
        for name, column in zip(("n_tokens", "n_known", "base_score", "score"), zip(*rows)):
            found = found.append_column(name, pa.array(column))
        del counts, cost_of
        give_back()
        return found.cast(schema)

    return score


def gram_costs(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 probability of the last byte of each gram after the bytes before it, as ``value``.

    ``grams`` has distinct values in ``gram`` (``order`` + 1 bytes as a number) and in ``n`` how often
    each occurs in training, 0 included.
    """

    def last(column: str, size: int):
        return F.col(column).bitwiseAND((1 << 8 * size) - 1)

    costs = []
    waiting = grams.select("gram", F.lit(0.0).alias("value"))
    longer = None
    for size in range(order, -1, -1):
        counts = grams.where("n > 0").groupBy(last("gram", size + 1).alias("tail")).agg(F.sum("n").alias("times"))
        contexts = counts.groupBy(F.shiftright("tail", 8).alias("context")).agg(F.sum("times").alias("total"), F.count("*").alias("kinds"))
        tried = waiting.withColumn("tail", last("gram", size + 1)).join(counts, "tail", "left")
        tried = tried.withColumn("context", F.shiftright("tail", 8)).join(contexts, "context", "left")
        total, kinds = F.coalesce("total", F.lit(0)), F.coalesce("kinds", F.lit(0))
        if longer is not None:
            # Bytes that followed the longer context are ruled out.
            out = longer.select(F.shiftright("tail", 8).alias("above"), last("tail", size + 1).alias("tail")).join(counts, "tail")
            out = out.groupBy("above").agg(F.sum("times").alias("out_total"), F.count("*").alias("out_kinds"))
            tried = tried.withColumn("above", F.shiftright(last("gram", size + 2), 8)).join(out, "above", "left")
            total, kinds = total - F.coalesce("out_total", F.lit(0)), kinds - F.coalesce("out_kinds", F.lit(0))
        chance = F.when(F.col("times").isNotNull(), F.col("times")).when(kinds > 0, kinds)
        step = F.when(chance.isNotNull(), F.log10(chance / (total + kinds))).otherwise(0.0)
        tried = saved(tried.select("gram", (F.col("value") + step).alias("value"), F.col("times").isNotNull().alias("known")), "contexts")
        costs.append(tried.where("known").select("gram", "value"))
        waiting, longer = tried.where("not known").select("gram", "value"), counts
    # Any byte that never occurred is as likely as any other.
    unseen = 256 - longer.count()
    costs.append(waiting.withColumn("value", F.col("value") - F.log10(F.lit(float(max(unseen, 1))))))
    found = costs[0]
    for more in costs[1:]:
        found = found.unionByName(more)
    return found


def score_texts(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """The log10 probability of each text under a model of those to ``learn`` from.

    ``documents`` has the columns ``id`` (of any type; may repeat), ``text`` and ``learn``
    (never null). White space between words counts as one blank, and a null text as an empty one.

    Returns id, learn, n_tokens (words and the end of the text), n_known (those that
    occur in training), train_tokens, base_score (the text under single-word counts,
    each with one added) and score (under the model). An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block")
    texts = documents.select(block, "id", "learn", "text")
    found = saved(texts.groupBy("block").applyInArrow(_count_block(order), "block long, word binary, gram long, n long"), "block-counts")

    words = saved(found.where("word is not null").groupBy("word").agg(F.sum("n").alias("value")), "word-counts")
    tokens, kinds = words.agg(F.coalesce(F.sum("value"), F.lit(0)), F.count_if(F.col("value") > 0)).first()
    costs = gram_costs(saved(found.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"), order)
    asked = found.where("word is not null").select("block", "word").join(words, "word").select("block", "word", F.lit(None).cast("long").alias("gram"), F.col("value").cast("double"))
    asked = asked.unionByName(found.where("gram is not null").select("block", "gram").join(costs, "gram").select("block", F.lit(None).cast("binary").alias("word"), "gram", "value"))
    schema = SCORES.format(id=texts.schema["id"].dataType.simpleString())
    scored = texts.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_score_block(order, tokens, kinds, to_arrow_schema(StructType.fromDDL(schema))), schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
