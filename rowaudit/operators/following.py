"""For each row, the next row of another table with the same key.

Also known as an as-of join, forward in time. Spark's joins would pair every row with
all later ones of its key; here both tables are sorted together once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.session import saved


def next_of_same_key(rows: DataFrame, candidates: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """``rows`` with the candidate that follows each of them, in ``next``, or null if none does.

    Both tables have the columns ``by`` (equal in a match) and ``time`` (equal or later in
    the candidate), never null. ``candidates`` has one more column, the struct ``next``:
    of several at one time the smallest is taken.

    Both are dealt into ranges of key and time, so one key may hold any share of the rows.
    What a range finds for the key that goes on from an earlier range is carried back to it.
    """
    place = [*by, time]
    row = F.struct(*(F.col(name) for name in rows.columns)).alias("_row")
    none = F.lit(None).cast(rows.select(row).schema["_row"].dataType).alias("_row")
    events = rows.select(*place, row, F.lit(None).cast(candidates.schema["next"].dataType).alias("next"))
    events = events.unionByName(candidates.select(*place, none, "next"))
    ranges = saved(events.repartitionByRange(*place).withColumn("_range", F.spark_partition_id()), "time-ranges")

    # From the latest to the earliest, with candidates before the rows of their time, best last.
    backwards = Window.partitionBy("_range", *by).orderBy(F.col(time).desc(), F.col("next").desc_nulls_last())
    found = ranges.withColumn("_found", F.last("next", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))

    # Only the last key of a range can go on in the next one, so these tables have two rows for each range at most.
    key = F.struct(*by)
    last = ranges.groupBy("_range").agg(F.max(key).alias("_key"))
    crossing = saved(last, "crossing-keys")
    firsts = ranges.where("next is not null").withColumn("_key", key).join(F.broadcast(crossing.select("_key").distinct()), "_key")
    firsts = firsts.groupBy("_key", "_range").agg(F.min(F.struct(time, "next")).alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.col("_range").desc()).rangeBetween(Window.unboundedPreceding, -1)
    carried = crossing.join(firsts, ["_key", "_range"], "full").withColumn("_carried", F.last("_first", ignorenulls=True).over(later))

    matched = found.where("_row is not null").withColumn("_key", key).join(carried, ["_range", "_key"], "left")
    return matched.select("_row.*", F.coalesce("_found", "_carried.next").alias("next"))
