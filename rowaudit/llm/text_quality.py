"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over words, of up to three
in a row. Shorter n-grams count by how many different words come before them, and
n-grams seen once, twice or more often are discounted differently. It is a Spark
table with a weight for each n-gram of the trusted texts, and grows with them. The
logarithm of a text's probability is a sum of such weights. The texts are dealt into
blocks; each asks for the n-grams that occur in it, and a join by hash finds their weights.
A text that helped to train a model looks better to it than a new one as good, so
the trusted texts train two models, and a text is judged by the one it had no part in.
Tables of n-grams are never broadcast: their joins split them by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.similar_sets import mixed
from rowaudit.llm.storage import narrowed, saved

#: A document is kept while its perplexity is within this quantile of the trusted documents of its language.
KEPT_QUANTILE = 0.99
#: Words counted together.
WORDS_AT_ONCE = 1_000_000
#: Bytes of the texts of a block, about.
BLOCK_BYTES = 2**23
#: Different words whose hashes a task remembers.
REMEMBERED_WORDS = 500_000

#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|\S")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Stand for the start and the end of a text. The numbers of the models, 0 and 1, stand for any word at all.
START, END = 2, 4


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode())
        return value


def model_of(text: str) -> Column:
    """Number of the model that a text trains if it is trusted; equal texts train the same."""
    return F.pmod(F.xxhash64(text), F.lit(2))


def ngrams(text: str, model: int, hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the one, two and three words that end at each place, from the second start mark to the end mark.

    No two models share a hash.
    """
    words = [START, START, *map(hashes.__getitem__, _WORD.findall(text)), END]
    one = np.array(words, np.uint64) ^ np.uint64(model)
    two = mixed(one[:-1] * _FACTOR + one[1:])
    three = mixed(two[:-1] * _FACTOR + one[2:])
    return one[1:].view(np.int64), two.view(np.int64), three.view(np.int64)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Each ``gram`` of ``words`` words with its number ``n`` over all rows of ``text`` and ``model``.

    ``context`` is the gram without its last word, ``lower`` the one without its first.
    """

    def counted(waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
        for words, columns in enumerate(zip(*waiting), 1):
            rows = np.concatenate(columns, axis=1)
            _, first, n = np.unique(rows[0], return_index=True, return_counts=True)
            gram, context, lower = rows[:, first]
            yield pd.DataFrame({"gram": gram, "context": context, "lower": lower, "words": words, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, waiting, size = _Hashes(), [], 0
        for batch in batches:
            for value, model in zip(batch["text"], batch["model"]):
                if value:
                    one, two, three = ngrams(value, model, hashes)
                    none = np.full(len(three), model)
                    waiting.append(
                        (np.stack((one[1:], none, none)), np.stack((two[1:], one[:-1], one[1:])), np.stack((three, two[:-1], two[1:])))
                    )
                    size += len(three)
                if size >= WORDS_AT_ONCE:
                    yield from counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from counted(waiting)

    rows = texts.mapInPandas(count, "gram long, context long, lower long, words int, n long")
    same = (F.min(column).alias(column) for column in ("context", "lower", "words"))
    return rows.groupBy("gram").agg(*same, F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> Column:
    """What to take off the count ``n`` of an n-gram of ``words`` words, estimated from how many occur 1 to 4 times.

    Where too few n-grams allow no estimate, it is 0.5, 1 and 1.5.
    """
    often = {(row["words"], row["n"]): row["count"] for row in counts.where("n <= 4").groupBy("words", "n").count().collect()}
    found = F.lit(0.0)
    for words in (1, 2, 3):
        once, *more = (often.get((words, n), 0) for n in (1, 2, 3, 4))
        off = [0.5, 1.0, 1.5]
        if once and all(more):
            share = once / (once + 2 * more[0])
            estimate = [n - (n + 1) * share * after / before for n, (before, after) in enumerate(zip((once, *more), more), 1)]
            off = estimate if all(0 < value < n for n, value in enumerate(estimate, 1)) else off
        for n, value in enumerate(off, 1):
            found = F.when((F.col("words") == words) & (F.least("n", F.lit(3)) == n), value).otherwise(found)
    return found


def fit(trusted: DataFrame, text: str = "text", model: Column | None = None) -> DataFrame:
    """The models: each ``gram`` of all trusted texts with its ``weight``. ``model`` is the number of the one that a text trains.

    A text's log probability is the sum of the weights of its n-grams, with the
    model's number once for each word. An n-gram's weight holds what it gains over
    the shorter one, and what it leaves to shorter ones as the context of the next word.
    Without trusted text the table is empty.
    """
    model = model_of(text) if model is None else model
    occurring = saved(count_ngrams(trusted.select(F.col(text).alias("text"), model.alias("model"))), "ngrams")
    preceded = occurring.where("words > 1").groupBy(F.col("lower").alias("gram")).agg(F.count("*").alias("n"))
    shorter = occurring.where("words < 3").drop("n").join(preceded.hint("merge"), "gram")
    counts = saved(occurring.where("words = 3").unionByName(shorter), "ngram-counts")
    counts = counts.withColumn("off", discounts(counts))
    sums = F.sum("n").alias("total"), F.sum("off").alias("left"), F.count("*").alias("kinds")
    contexts = saved(counts.groupBy("context").agg(*sums), "ngram-contexts")
    # All unknown words together count as one more kind.
    roots = contexts.where("context in (0, 1)").withColumn("p_lower", 1 / (F.col("kinds") + 1))
    weights = contexts.select(F.col("context").alias("gram"), F.log(F.col("left") / F.col("total")).alias("weight"))
    weights = weights.union(roots.select("context", F.log("p_lower")))
    below = None
    for words in (1, 2, 3):
        grams = counts.where(F.col("words") == words)
        if below is None:
            grams = grams.join(F.broadcast(roots), "context")
        else:
            shorter = below.select(F.col("gram").alias("lower"), F.col("p").alias("p_lower"))
            grams = grams.join(contexts.hint("merge"), "context").join(shorter.hint("merge"), "lower")
        own, lower = F.col("n") - F.col("off"), F.col("left") * F.col("p_lower")
        below = grams.select("gram", ((own + lower) / F.col("total")).alias("p"), F.log1p(own / lower).alias("gain"))
        if words == 2:
            below = saved(below, "word-pairs")
        weights = weights.union(below.select("gram", "gain"))
    return saved(weights.groupBy("gram").agg(F.sum("weight").alias("weight")), "ngram-weights")


def _asked(block: pd.DataFrame) -> pd.DataFrame:
    """The different n-grams of a block of texts."""
    hashes = _Hashes()
    found = [np.concatenate(ngrams(text, model, hashes)) for text, model in zip(block["text"], block["model"])]
    grams = np.unique(np.concatenate(found))
    return pd.DataFrame({"block": np.full(len(grams), block["block"].iloc[0]), "gram": grams})


def _measured(constants: dict[int, float]):
    """Gives the texts of a block their perplexity. ``constants`` holds each model's weight for any word."""

    def measure(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("gram")
        # The last entry stands for every n-gram that the model does not know.
        grams = np.append(known["gram"].to_numpy(np.int64), np.iinfo(np.int64).max)
        weights = np.append(known["weight"].to_numpy(float), 0.0)
        hashes, found = _Hashes(), []
        for text, model in zip(block["text"], block["model"]):
            parts = ngrams(text, model, hashes)
            wanted = np.concatenate(parts)
            at = np.searchsorted(grams, wanted)
            total = weights[at][grams[at] == wanted].sum()
            found.append(np.exp(-total / len(parts[2]) - constants[model]))
        return pd.DataFrame({"version": block["version"], "perplexity": found})

    return measure


def perplexities(documents: DataFrame, models: DataFrame, id: str = "doc_id", text: str = "text", model: Column | None = None) -> DataFrame:
    """Perplexity by word of each text, by the ``version`` that ``version_of`` gives; null and empty texts have none.

    ``model`` is the number of the one that judges a text: if not given, the one that
    it had no part in. An empty table of models gives an empty result.
    """
    constants = {row["gram"]: row["weight"] for row in models.where("gram in (0, 1)").collect()}
    if not constants:
        return documents.select(version_of(id, text).alias("version"), F.lit(None).cast("double").alias("perplexity")).where("false")
    if model is None:
        model = 1 - model_of(text) if len(constants) == 2 else F.lit(next(iter(constants)))
    texts = documents.where(F.col(text) != "").select(version_of(id, text).alias("version"), F.col(text).alias("text"), model.cast("long").alias("model"))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = texts.select(F.pmod("version", F.lit(size // BLOCK_BYTES + 1)).alias("block"), "version", "text", "model").groupBy("block")
    known = blocks.applyInPandas(_asked, "block long, gram long").join(models.hint("merge"), "gram")
    found = blocks.cogroup(known.select("block", "gram", "weight").groupBy("block")).applyInPandas(_measured(constants), "version long, perplexity double")
    return found.groupBy("version").agg(F.first("perplexity").alias("perplexity"))


def version_of(id: str, text: str) -> Column:
    """A hash that tells documents apart, also those that share an id."""
    return F.xxhash64(id, text)


def judge(
    documents: DataFrame,
    trusted: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    quantile: float = KEPT_QUANTILE,
) -> DataFrame:
    """``id``, language, ``perplexity``, ``threshold`` and ``kept`` for every document.

    ``trusted`` holds the ids of trusted documents. The threshold is the given
    quantile of the trusted perplexities in the document's language, or of all
    of them where the language has none. Texts without perplexity are not kept,
    nor is any text if there is no trusted one.
    """
    ids = trusted.select(F.col(id).alias("_trusted")).distinct()
    texts = narrowed(documents.select(id, text), trusted, id).join(ids, F.col(id) == F.col("_trusted"), "left_semi")
    found = saved(perplexities(documents, fit(texts, text), id, text), "text-perplexities")
    rows = documents.select(F.col(id).alias("id"), F.col(language).alias("language"), version_of(id, text).alias("version"))
    scored = rows.join(found, "version", "left").join(ids, F.col("id") == F.col("_trusted"), "left")
    scored = saved(scored.select("id", "language", "perplexity", F.col("_trusted").isNotNull().alias("trusted")), "perplexities")
    known = scored.where("trusted")
    at = F.percentile_approx("perplexity", quantile, 10_000)
    limits = known.groupBy("language").agg(at.alias("own"))
    overall = known.agg(at.alias("overall")).first()["overall"]
    judged = scored.join(limits.withColumnRenamed("language", "_language"), F.col("language").eqNullSafe(F.col("_language")), "left")
    threshold = F.coalesce("own", F.lit(overall))
    return judged.select(
        F.col("id").alias(id),
        F.col("language").alias(language),
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )
