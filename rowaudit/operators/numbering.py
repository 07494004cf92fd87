"""Gapless row numbering without a global sort or a single-partition window.

The rows are saved once, each with the number of its partition and its place in
it, sorted by group within the partition. From then on both are data: however
later jobs split the saved files, a row keeps them. A small table with the size and
first place of each block (a group's rows in one partition) gives the block its
first number:

    Row_ID = start + rows of the group in earlier partitions
                   + place - first place of the block

Only that table is shuffled, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.session import saved


def _blocks(placed: DataFrame, keys: list[str], start: int | DataFrame) -> DataFrame:
    """For each block, what to add to a row's place to get its number."""
    blocks = placed.groupBy(*keys, "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_from"))
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    if isinstance(start, DataFrame):
        starts = F.broadcast(start.select(*keys, "_start"))
        blocks = blocks.join(starts, keys, "left") if keys else blocks.join(starts, F.lit(True), "left")
        first = F.coalesce(F.col("_start").cast("long"), F.lit(1))
    else:
        first = F.lit(int(start))
    return blocks.select(*keys, "_part", (first + before - F.col("_from")).alias("_shift"))


def number_rows(
    df: DataFrame, id_col: str = "Row_ID", start: int | DataFrame = 1, group: str | None = None
) -> DataFrame:
    """Number rows 1..N (or from ``start``) without gaps, per ``group`` if given.

    ``start`` may be a small DataFrame with the group column and ``_start``
    (one row per group), such as one past each tier's highest stored id;
    groups missing from it start at 1. The group is never null. Which row
    receives which number is not specified, but every read of the result gives
    the same numbers.
    """
    keys = [group] if group else []
    tagged = df.withColumn("_part", F.spark_partition_id())
    if group:
        tagged = tagged.sortWithinPartitions(group)
    placed = saved(tagged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    # One row per task of the saving job and group, so its size is bounded by the number of tasks.
    blocks = F.broadcast(_blocks(placed, keys, start))
    numbered = placed.join(blocks, [*keys, "_part"])
    return numbered.select(*df.columns, (F.col("_place") + F.col("_shift")).alias(id_col))
