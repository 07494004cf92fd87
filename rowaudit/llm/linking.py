"""Connected components of links, found in parallel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links``, whose columns are ``a`` and ``b``.

    A distributed union-find. In each round every id joins its neighbour of
    least hash, links between joined ids fall away, and the rest go on to the
    next round. As hashes change with the round, a round leaves half of the ids
    at most, on average; a chain or a star of any size takes few rounds.
    """
    live = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    unions: list[DataFrame] = []
    while not live.isEmpty():
        order = F.lit(len(unions))
        both = live.union(live.select("b", "a")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min_by("other", F.struct(F.xxhash64("other", order), "other")).alias("other"))
        joined = F.struct(F.xxhash64("other", order), "other") < F.struct(F.xxhash64("id", order), F.col("id").alias("other"))
        union = saved(least.select("id", F.when(joined, F.col("other")).otherwise(F.col("id")).alias("root")), "unions")
        unions.append(union)
        moved = live.join(union.toDF("a", "root_a"), "a").join(union.toDF("b", "root_b"), "b")
        live = saved(moved.where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not unions:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)

    def follow(found: DataFrame, union: DataFrame) -> DataFrame:
        # The root of one round may have joined another id in the next.
        later = union.toDF("root", "next")
        return found.join(later, "root", "left").select("id", F.coalesce("next", "root").alias("root"))

    roots = saved(reduce(follow, unions[1:], unions[0]), "roots")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
