"""Repeated and nearly repeated lines, removed from all documents but one.

Lines get MinHash signatures over character shingles. Bands bring candidates
together, exact Jaccard similarity confirms them, and of each connected component
the first line, by document and place, stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.llm.similar_sets import mixed, permutations, similar_groups
from rowaudit.llm.storage import narrowed, saved, unused
from rowaudit.llm.workers import give_back, release

#: Lines without a letter or digit, such as rules and brackets, carry no content and are left alone.
_CONTENT = re.compile(r"[^\W_]")
#: Characters of a shingle: so few that a changed word leaves most of a line's shingles as they were.
SHINGLE = 5
#: Least similarity of linked lines in percent.
PERCENT = 80
#: At 80 % similarity the bands miss less than one pair in 10,000. With fewer rows, lines that
#: share no more than common letter sequences would meet, and ever more of them as the lines increase.
ROWS = 8
#: Passes over the texts, and minima of each. Each pass shuffles its own bands, so that they don't all take disk space at once.
PASSES, MINIMA = 2, 96
#: Characters that are hashed together: few enough for the processor's cache.
CHARS_AT_ONCE = 2**16
#: Lines whose band keys are sent together, and different lines that a task remembers.
LINES_AT_ONCE, REMEMBERED_LINES = 2**14, 2**17
#: Band keys that one task compares together, about.
KEYS_OF_A_SLOT = 2**18

_PERMUTATIONS = permutations(PASSES * MINIMA, seed=2)
#: The minima of each band. Every minimum is in three bands; no two bands have more than one in common.
_BANDS = np.array([[(band + place * shift) * ROWS % MINIMA + place for place in range(ROWS)] for shift in range(3) for band in range(MINIMA // ROWS)])
_BASE = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(codes: np.ndarray) -> np.ndarray:
    """A hash of the SHINGLE characters from each place on."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    count = len(codes) - SHINGLE + 1
    hashes = codes[:count]
    for place in range(1, SHINGLE):
        hashes = hashes * np.uint64(_BASE) + codes[place : place + count]
    return (mixed(hashes) >> np.uint64(32)).astype(np.uint32)


def _hashed(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where those of each line start; the lines are in lower case and no shorter than a shingle."""
    lengths = np.fromiter(map(len, lines), int, len(lines))
    ends = np.cumsum(lengths)
    hashes = _rolling(np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32))
    # Shingles that reach into the next line belong to none.
    inside = np.ones(ends[-1], bool)
    for place in range(1, SHINGLE):
        inside[ends - place] = False
    return hashes[inside[: len(hashes)]], ends - lengths - np.arange(len(lines)) * (SHINGLE - 1)


def _sets(lines: list[str]) -> Iterator[np.ndarray]:
    """The set of each line, all computed together; the lines are in lower case."""
    long = [line for line in lines if len(line) >= SHINGLE]
    found = iter(())
    if long:
        hashes, starts = _hashed(long)
        owners = np.repeat(np.arange(len(long), dtype=np.uint64), np.diff(starts, append=len(hashes)))
        owned = np.sort(owners << np.uint64(32) | hashes)
        owned = owned[np.append(True, owned[1:] != owned[:-1])]
        bounds = np.searchsorted(owned, np.arange(len(long) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        owned &= np.uint64(2**32 - 1)
        found = (owned[start:end] for start, end in zip(bounds, bounds[1:]))
    for line in lines:
        yield next(found) if len(line) >= SHINGLE else np.empty(0, np.uint64)


def shingle_sets(lines: Iterable[str]) -> Iterator[np.ndarray]:
    """Sorted hashes of each line's distinct shingles, in lower case."""
    waiting, chars = [], 0
    for line in lines:
        waiting.append(line.lower())
        chars += len(line)
        if chars >= CHARS_AT_ONCE:
            yield from _sets(waiting)
            waiting, chars = [], 0
    yield from _sets(waiting)


def line_shingles(line: str) -> np.ndarray:
    """Sorted hashes of a line's distinct shingles, in lower case."""
    return next(shingle_sets([line]))


def line_key(line: str) -> int:
    """A 64-bit hash that stands for all equal lines; white space at the ends does not count."""
    return xxhash.xxh3_64_intdigest(line.strip().encode()) - 2**63


def _band_keys(lines: list[str], factors: np.ndarray) -> np.ndarray:
    """A row of band keys for each line; the lines are in lower case and no shorter than a shingle."""
    hashes, starts = _hashed(lines)
    minima, ordered = np.empty((len(factors), len(lines)), np.uint32), np.empty_like(hashes)
    for row, factor in zip(minima, factors):
        np.minimum.reduceat(np.multiply(hashes, factor, out=ordered), starts, out=row)
    keys = np.arange(1, len(_BANDS) + 1, dtype=np.uint64)[:, None]
    for places in _BANDS.T:
        keys = mixed(keys * _MIX + minima[places])
    return keys.T


def _different_lines(texts: Iterator[str | None]) -> Iterator[tuple[int, str]]:
    """Key and lower-case form of each line long enough for a shingle; most copies are left out."""
    seen: set[int] = set()
    for text in texts:
        for line in (text or "").split("\n"):
            if _CONTENT.search(line) and (key := line_key(line)) not in seen:
                if len(seen) >= REMEMBERED_LINES:
                    seen.clear()
                seen.add(key)
                lowered = line.strip().lower()
                if len(lowered) >= SHINGLE:
                    yield key, lowered


def _dealt(slots: int, factors: np.ndarray):
    """Deals the band keys of all lines out to ``slots``; equal keys get the same one.

    Half of a line's key goes with them. It takes less space, and lines that share it by chance are told apart when they are compared.
    """

    def packed(ids: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(keys)
        owners = np.repeat(np.array(ids, np.int64).astype(np.uint32), found.shape[1])
        found = found.ravel()
        slot = ((found >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int32)
        # Short numbers are sorted much faster.
        slot = slot.astype(np.uint16) if slots <= 2**16 else slot
        order = np.argsort(slot, kind="stable")
        used, starts = np.unique(slot[order], return_index=True)
        parts = [np.split(column[order], starts[1:]) for column in (found.astype(np.uint32), owners)]
        columns = [pa.array(used, pa.int32()), *(pa.array([x.tobytes() for x in part], pa.binary()) for part in parts)]
        return pa.record_batch(columns, ["slot", "keys", "ids"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        ids, keys, waiting, chars = [], [], [], 0
        for key, line in _different_lines(value.as_py() for batch in batches for value in batch["text"]):
            ids.append(key)
            waiting.append(line)
            chars += len(line)
            if chars >= CHARS_AT_ONCE or len(ids) >= LINES_AT_ONCE:
                keys.append(_band_keys(waiting, factors))
                waiting, chars = [], 0
            if len(ids) >= LINES_AT_ONCE:
                yield packed(ids, keys)
                ids, keys = [], []
        if waiting:
            keys.append(_band_keys(waiting, factors))
        if ids:
            yield packed(ids, keys)
        del ids, keys, waiting
        give_back()

    return deal


def _shared(slot: pd.DataFrame) -> pd.DataFrame:
    """The band keys of a slot that different lines share, with half of these lines' keys."""
    keys = np.frombuffer(b"".join(slot["keys"]), np.uint32)
    ids = np.frombuffer(b"".join(slot["ids"]), np.uint32)

    def beside(same: np.ndarray) -> np.ndarray:
        return np.append(same, False) | np.append(False, same)

    order = np.argsort(keys)
    order = order[beside(keys[order][1:] == keys[order][:-1])]
    order = order[np.lexsort((ids[order], keys[order]))]
    keys, ids = keys[order], ids[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[: len(keys)]
    keys, ids = keys[new], ids[new]
    shared = beside(keys[1:] == keys[:-1])[: len(keys)]
    return pd.DataFrame({"band": (int(slot["slot"].iloc[0]) << 32) + keys[shared].astype(np.int64), "half": ids[shared].astype(np.int64)})


@F.pandas_udf(T.ArrayType(T.LongType()))
def _line_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([[line_key(line) if _CONTENT.search(line) else None for line in (text or "").split("\n")] for text in texts])


@F.pandas_udf(T.ArrayType(T.StructType().add("id", "long").add("text", "string")))
def _keyed_lines(texts: pd.Series, wanted: pd.Series) -> pd.Series:
    answers = []
    for text, places in zip(texts, wanted):
        lines = text.split("\n")
        answers.append([{"id": line_key(lines[place]), "text": lines[place].strip()} for place in places])
    return pd.Series(answers)


def repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the ``places`` of lines that stand elsewhere already, counted from 0.

    ``version`` is a hash of the text, which tells documents apart that share an id.
    """
    texts = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    lines = texts.select("id", "version", F.posexplode(_line_keys("text")).alias("place", "key")).where("key is not null")
    lines = saved(lines, "lines")
    at = F.struct("id", "version", "place")
    classes = saved(lines.groupBy("key").agg(F.min(at).alias("first"), F.count("*").alias("copies")), "equal-lines")
    meeting = _meeting(texts.select("text"), classes.select("key"))
    holders = classes.join(meeting.select(F.col("id").alias("key")), "key").groupBy("first.id", "first.version")
    places = saved(holders.agg(F.collect_list("first.place").alias("places")), "line-places")
    wanted = narrowed(texts, places, "id").join(places, ["id", "version"]).select(F.explode(_keyed_lines("text", "places")).alias("line")).select("line.*")
    groups = similar_groups(meeting, wanted, shingle_sets, PERCENT)
    firsts = classes.join(groups.withColumnRenamed("id", "key"), "key", "left").select(
        "key", "first", "copies", F.col("component").isNotNull().alias("linked"), F.coalesce("component", "key").alias("component")
    )
    firsts = saved(firsts.where("copies > 1 or linked").drop("linked"), "line-groups")
    keepers = firsts.groupBy("component").agg(F.min("first").alias("keeper"), F.sum("copies").alias("total")).where("total > 1")
    repeated = firsts.select("key", "component").join(keepers, "component").select("key", "keeper")
    counted = lines.select("id", "version", "place", "key").join(repeated, "key", "left")
    gone = F.when(F.col("keeper").isNotNull() & (F.col("keeper") != at), F.col("place"))
    return counted.groupBy("id", "version").agg(F.collect_list(gone).alias("places"))


def _meeting(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Lines that share a band with a different line, with the bands that they share. ``keys``: of all different lines."""
    slots = keys.count() * len(_BANDS) // KEYS_OF_A_SLOT + 1
    found = []
    for number, factors in enumerate(np.split(_PERMUTATIONS, PASSES)):
        dealt = texts.mapInArrow(_dealt(slots, factors), "slot int, keys binary, ids binary")
        shared = saved(dealt.groupBy("slot").applyInPandas(_shared, "band long, half long"), "shared-bands")
        # Bands of different passes are different ones.
        found.append(shared.select("half", (F.col("band") * PASSES + number).alias("band")))
    bands = reduce(DataFrame.union, found).groupBy("half").agg(F.collect_set("band").alias("bands"))
    halves = keys.select(F.col("key").alias("id"), F.expr("key & 4294967295").alias("half"))
    return saved(halves.join(bands, "half").select("id", "bands"), "meeting-lines")


def drop_repeated_lines(
    documents: DataFrame, id: str = "doc_id", text: str = "text", dropped: str = "lines_dropped", emptied: str = "emptied"
) -> DataFrame:
    """``documents`` with repeated lines cut from the text, and two more columns.

    ``lines_dropped`` counts the cut lines, and ``emptied`` tells that only blank
    lines are left of a text that lost some; columns of these names are
    replaced. Null texts stay null, and lines without letters and digits always stay. Rows
    with the same id and text are one document: none loses lines to the other.
    """
    found = saved(repeated_lines(documents, id, text).where("size(places) > 0"), "repeated-lines")
    key, version, places = (unused(name, documents) for name in ("_id", "_version", "_places"))
    found = found.toDF(key, version, places)
    same = (documents[id] == found[key]) & (F.xxhash64(documents[text]) == found[version])
    joined = documents.join(found, same, "left")
    kept = F.filter(F.split(joined[text], "\n"), lambda line, place: ~F.array_contains(places, place))
    cut = F.col(places).isNotNull()
    blank = ~F.exists(kept, lambda line: line.rlike(r"\S"))
    return joined.withColumns(
        {
            text: F.when(cut, F.array_join(kept, "\n")).otherwise(joined[text]),
            dropped: F.when(cut, F.size(F.array_distinct(places))).otherwise(0).cast("long"),
            emptied: F.when(cut, blank).otherwise(False),
        }
    ).drop(key, version, places)
