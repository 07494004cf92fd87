"""Groups of texts whose shingle sets are similar, found without comparing all pairs.

MinHash bands bring texts that may be similar into common buckets. There a
signature tree finds the pairs to check: its nodes hold the joined token bitmaps
and the size range of the texts below, so a pair of nodes is passed over when even
the largest overlap that it allows is too small. Every link is checked exactly.

Texts that are already connected are not compared again. A first round over a few
bands connects large families of near copies; the second goes through every bucket
in which two groups still meet. Buckets of any size are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.llm.linking import components
from rowaudit.llm.storage import narrowed, saved
from rowaudit.llm.workers import give_back

#: Texts of a bucket that one task compares with each other, or with as many others.
BLOCK_SIZE = 500
#: Texts below the lowest nodes of a tree.
LEAF_SIZE = 8
#: Links that a task hands on together.
LINKS_AT_ONCE = 10_000
#: Bands of the first round.
FIRST_BANDS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` minima; minima of different bands never share a key."""
    bands = minima.reshape(*minima.shape[:-1], -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[-2] + 1, dtype=np.uint64), bands.shape[:-1])
    for row in range(rows):
        keys = mixed(keys * _MIX + bands[..., row])
    return keys.view(np.int64)


def permutations(count: int, seed: int = 1) -> np.ndarray:
    """Odd multipliers that order 32-bit hashes in so many ways."""
    return np.random.default_rng(seed).integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes that two sets share."""
    both = np.concatenate((a, b))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


class SignatureTree:
    """Finds enough links between sets of hashes to connect whatever their links connect."""

    def __init__(self, sets: Sequence[np.ndarray], groups: Sequence, percent: int):
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.order, self.percent = order, percent
        self.sets = [sets[i] for i in order]
        self.sizes = np.array([len(s) for s in self.sets])
        width = 1 << max(8, int(self.sizes.max(initial=1) * 2 - 1).bit_length())
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, values in zip(self.bits, self.sets):
            place = values & np.uint64(width - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(int), np.uint64(1) << (place & np.uint64(63)))
        #: Tokens that share a bit with another of their set.
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        numbers: dict = {}
        self.group = np.array([numbers.setdefault(groups[i], len(numbers)) for i in order])
        self.left = len(numbers)
        self.links: list[tuple[int, int]] = []

    def _node(self, low: int, high: int) -> tuple:
        part = slice(low, high)
        halves = None
        if high - low > LEAF_SIZE:
            middle = (low + high) // 2
            halves = self._node(low, middle), self._node(middle, high)
            bits = halves[0][2] | halves[1][2]
        else:
            bits = np.bitwise_or.reduce(self.bits[part], axis=0)
        return low, high, bits, int(self.hidden[part].max()), halves

    def _possible(self, a: tuple, b: tuple) -> bool:
        """Whether two sets below the nodes can overlap enough; sizes rise along the order."""
        needed = max(self.sizes[a[0]], self.sizes[b[0]]) * self.percent
        smaller = min(self.sizes[a[1] - 1], self.sizes[b[1] - 1])
        return smaller * 100 >= needed and (int(np.bitwise_count(a[2] & b[2]).sum()) + min(a[3], b[3])) * 100 >= needed

    def _visit(self, a: tuple, b: tuple) -> None:
        if self.left == 1 or not self._possible(a, b):
            return
        if a is b and a[4]:
            self._visit(a[4][0], a[4][0])
            self._visit(a[4][1], a[4][1])
            self._visit(a[4][0], a[4][1])
        elif a[4] and (not b[4] or a[1] - a[0] >= b[1] - b[0]):
            self._visit(a[4][0], b)
            self._visit(a[4][1], b)
        elif b[4]:
            self._visit(a, b[4][0])
            self._visit(a, b[4][1])
        else:
            for i in range(a[0], a[1]):
                for j in range(max(i + 1, b[0]), b[1]):
                    if self.group[i] != self.group[j]:
                        self._check(i, j)

    def _check(self, i: int, j: int) -> None:
        size = self.sizes[i] + self.sizes[j]
        most = int(np.bitwise_count(self.bits[i] & self.bits[j]).sum()) + min(self.hidden[i], self.hidden[j])
        if not size or most * (100 + self.percent) < size * self.percent:
            return
        both = _overlap(self.sets[i], self.sets[j])
        if both * 100 >= (size - both) * self.percent:
            self.links.append((self.order[i], self.order[j]))
            self.group[self.group == self.group[j]] = self.group[i]
            self.left -= 1

    def find(self) -> list[tuple[int, int]]:
        """Index pairs of linked sets."""
        if self.left > 1:
            root = self._node(0, len(self.sets))
            self._visit(root, root)
        return self.links


def connecting_links(sets: Sequence[np.ndarray], groups: Sequence, percent: int) -> list[tuple[int, int]]:
    """Index pairs of linked sets, enough to connect whatever all links connect. Few sets are compared without a tree."""
    if len(sets) > LEAF_SIZE:
        return SignatureTree(sets, groups, percent).find()
    groups, links = list(groups), []
    for j, other in enumerate(sets):
        for i, one in enumerate(sets[:j]):
            small, large = sorted((len(one), len(other)))
            if groups[i] == groups[j] or not small or small * 100 < large * percent:
                continue
            both = _overlap(one, other)
            if both * 100 >= (small + large - both) * percent:
                links.append((i, j))
                groups = [groups[i] if group == groups[j] else group for group in groups]
    return links


def _round(
    bands: DataFrame, texts: DataFrame, groups: DataFrame, to_sets: Callable[[Iterable[str]], Iterable[np.ndarray]], percent: int, across: bool
) -> DataFrame:
    """Links found in the buckets where several groups meet; ``across``: also between a bucket's blocks."""
    members = bands.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    print_of = F.bit_xor(F.xxhash64("id"))
    buckets = members.groupBy("band").agg(F.count("*").alias("size"), F.min("group").alias("first"), F.max("group").alias("last"), print_of.alias("print"))
    # Buckets with the same members are compared once.
    buckets = buckets.where("first <> last").groupBy("size", "first", "last", "print").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("size") / BLOCK_SIZE).cast("int")
    chosen = members.join(buckets.select("band", blocks.alias("blocks")), "band")
    block = F.pmod(F.xxhash64("id", "band"), "blocks").cast("int")
    if across:
        others = F.sequence(F.lit(0), F.col("blocks") - 1)
        cells = F.transform(others, lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    else:
        cells = F.array(F.struct(block.alias("i"), block.alias("j")))
    visits = chosen.select("id", "group", F.struct("band", cells.alias("cells")).alias("visit"))
    visits = saved(visits.groupBy("id", "group").agg(F.collect_list("visit").alias("visits")), "bucket-visits")
    schema = T.StructType().add("a", "long").add("b", "long")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = ["band", "i", "j", "id", "group"]
        rows = (row for batch in batches for row in zip(*(batch[column].tolist() for column in numbers), to_sets(batch["text"])))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=itemgetter(0, 1, 2)):
            *_, ids, groups_of, sets = zip(*members)
            found += [(ids[a], ids[b]) for a, b in connecting_links(sets, groups_of, percent)]
            if len(found) >= LINKS_AT_ONCE:
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        give_back()

    met = narrowed(texts, visits, "id").join(visits, "id").select("id", "group", "text", F.explode("visits").alias("visit"))
    met = met.select("visit.band", F.explode("visit.cells").alias("cell"), "id", "group", "text")
    met = met.select("band", "cell.*", "id", "group", "text").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return saved(met.mapInPandas(compare, schema), "similar-pairs")


def similar_groups(
    bands: DataFrame, texts: DataFrame, to_sets: Callable[[Iterable[str]], Iterable[np.ndarray]], percent: int, rounds: int = 2
) -> DataFrame:
    """``id`` and ``component`` of the texts that link with others.

    ``bands``: ``id`` (long) and ``bands`` (array of long) of texts with different
    sets. ``texts``: ``id`` and ``text``, of these and maybe others. ``to_sets`` gives
    the sets of many texts, one by one and sorted. Two link when their Jaccard similarity is at least ``percent`` / 100.
    """
    schema = "id long, component long"
    groups = bands.sparkSession.createDataFrame([], schema)
    links = None
    for step in range(rounds):
        last = step == rounds - 1
        keys = "bands" if last else F.slice("bands", 1, FIRST_BANDS)
        exploded = bands.select("id", F.explode(keys).alias("band"))
        found = _round(exploded, texts, groups, to_sets, percent, across=last)
        links = found if links is None else links.union(found)
        groups = components(links)
    return groups
