"""A weighted sample that estimates sums without bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which each group is searched for its sample at first.
PARTS = 256


def priority_sample(rows: DataFrame, by: Sequence[str], id: Sequence[str], value: str, size: int, seed: int) -> DataFrame:
    """``size`` rows of each group of ``by``, large values more likely, with a ``Weight``.

    Priority sampling: a row's priority is its value divided by a random number from 0
    to 1. The rows of highest priority are drawn, and each stands for its value or for
    the highest priority that was not drawn, whichever is more. So the weights of any
    part of a group add up to its values on average. A group with no more rows is drawn
    whole, and its weights are the values.

    The random number comes from the ``seed`` and the row's ``id``, so the same seed draws
    the same rows however they are stored. Rows with a value of null, 0 or less are never drawn.
    """
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by, *id), 11) + F.lit(0.5)) / F.lit(2.0**53)
    drawn = rows.where(F.col(value) > 0).withColumn("_priority", F.col(value).cast("double") / random)

    def highest(rows: DataFrame, *parts: Column | str) -> DataFrame:
        order = Window.partitionBy(*by, *parts).orderBy(F.col("_priority").desc(), *id)
        return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size + 1)

    # Each task keeps its own highest first, then some tasks together, and last the group.
    drawn = highest(drawn.withColumn("_part", F.spark_partition_id() % PARTS), "_part")
    drawn = highest(drawn.drop("_place", "_part"))
    left_out = F.max(F.when(F.col("_place") == size + 1, F.col("_priority"))).over(Window.partitionBy(*by))
    weight = F.greatest(F.col(value).cast("double"), left_out)
    return drawn.withColumn("Weight", weight).where(F.col("_place") <= size).drop("_priority", "_place")
