"""Documents that share most of their word shingles, joined into groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.llm.similar_sets import band_keys, mixed, permutations, similar_groups
from rowaudit.llm.storage import saved

#: Words of a shingle, and the least similarity of linked documents in percent.
WORDS, PERCENT = 4, 85
#: At 85 % similarity all bands miss a pair with a probability below one in a million.
BANDS, ROWS = 24, 5
#: Shingles that are hashed together, which bounds memory for any length of text.
AT_ONCE = 8_192

_PERMUTATIONS = permutations(BANDS * ROWS)
_BASE = np.uint64(0x100000001B3)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, one without words has none.

    Only A-Z are lower-cased, and only ASCII white space parts words.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        total = total * _BASE + hashes[place : len(hashes) - size + 1 + place]
    return np.unique(mixed(total))


def _minima(hashes: np.ndarray) -> np.ndarray:
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [(low[i : i + AT_ONCE, None] * _PERMUTATIONS).min(axis=0) for i in range(0, len(low), AT_ONCE)]
    return np.minimum.reduce(parts)


def _signature(words: int):
    schema = T.StructType().add("size", "long").add("set_key", "binary").add("bands", T.ArrayType(T.LongType()))

    @F.pandas_udf(schema)
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            known = len(found) > 0
            rows.append(
                (len(found), xxhash.xxh3_128_digest(found.tobytes()) if known else None, band_keys(_minima(found), ROWS) if known else None)
            )
        return pd.DataFrame(rows, columns=["size", "set_key", "bands"])

    return signature


def join_similar(
    documents: DataFrame, id: str = "doc_id", text: str | Column = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id within reach of links, the document's own
    included. Documents with equal sets count as one until the end. Null texts
    and texts without words link with nothing.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))
    signed = saved(texts.select("id", _signature(words)("text").alias("s")).select("id", "s.*"), "set-signatures")
    classes = signed.where("size > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
    classes = saved(classes, "equal-sets")
    groups = similar_groups(classes.select("id", "bands"), texts, lambda values: (shingles(value, words) for value in values), percent)
    members = classes.select("set_key", "id").join(groups, "id", "left")
    members = members.select("set_key", F.coalesce("component", "id").alias("component"))
    return signed.join(members, "set_key", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
