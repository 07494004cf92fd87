"""Finds bursts of sales by one buyer while sales are staged.

Sales that fall into one slot of the clock as long as the allowed gap belong to the same
burst. So each batch only writes the counts of its slots, to a folder of its own which a
replay overwrites, and the stream keeps no state. Readers add the slots up and join
neighbouring ones. A buyer has at most one row a slot, however many sales.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowaudit.functions.rules import first_failure, sales_rules
from rowaudit.operators.checks import VERDICT_SQL

SLOTS = "Customer_Email string, slot timestamp_ntz, first timestamp_ntz, last timestamp_ntz, sales long, failed long"


def count_slots(staged: DataFrame, gap: dt.timedelta, lateness: dt.timedelta) -> DataFrame:
    """Sales of each buyer in each slot of length ``gap``; those staged late or without a date have a null slot.

    Late is a sale staged more than ``lateness`` after its date, whatever the dates of others.
    """
    date = F.col("Transaction_Date")
    late = date.isNull() | (F.col("Staged_At") > date + F.lit(lateness))
    # A null time would drop the row from the window function.
    slot = F.window(F.coalesce(date, F.lit("1970-01-01").cast("timestamp_ntz")), f"{int(gap.total_seconds())} seconds")["start"]
    rows = staged.where("Customer_Email is not null").select(
        "Customer_Email", date, slot.alias("_start"), late.alias("_late"), first_failure(sales_rules()).alias("_verdict")
    )
    slots = rows.groupBy("Customer_Email", F.when(~F.coalesce("_late", F.lit(False)), F.col("_start")).alias("slot"))
    return slots.agg(
        F.min("Transaction_Date").alias("first"),
        F.max("Transaction_Date").alias("last"),
        F.count("*").alias("sales"),
        F.count("_verdict").alias("failed"),
    )


def start_counting(
    staged: DataFrame, sink: str, checkpoint: str, gap: dt.timedelta, lateness: dt.timedelta, available_now: bool = True
) -> StreamingQuery:
    """Write the slots of each batch below ``sink``. ``gap`` must stay the same while a stream resumes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        count_slots(batch, gap, lateness).write.mode("overwrite").parquet(posixpath.join(sink, f"batch_id={batch_id}"))

    writer = staged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def purchase_bursts(slots: DataFrame, gap: dt.timedelta, least: int) -> DataFrame:
    """Bursts of at least ``least`` sales, none more than ``gap`` after the one before, and how many fail a rule.

    Each buyer's late sales are counted in a row without start and end.
    """
    totals = F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sales").alias("Sales"), F.sum("failed").alias("Failed_Sales")
    whole = slots.groupBy("Customer_Email", "slot").agg(*totals)
    in_order = Window.partitionBy("Customer_Email").orderBy("slot")
    starts = (F.col("first") > F.lag("last").over(in_order) + F.lit(gap)).alias("_starts")
    marked = whole.where("slot is not null").select("*", starts)
    numbered = marked.withColumn("_burst", F.count_if("_starts").over(in_order))
    bursts = numbered.groupBy("Customer_Email", "_burst").agg(
        F.min("first").alias("Burst_Start"), F.max("last").alias("Burst_End"), F.sum("Sales").alias("Sales"), F.sum("Failed_Sales").alias("Failed_Sales")
    )
    none = F.lit(None).cast("timestamp_ntz")
    late = whole.where("slot is null").select("Customer_Email", none.alias("Burst_Start"), none.alias("Burst_End"), "Sales", "Failed_Sales")
    return bursts.where(F.col("Sales") >= least).drop("_burst").unionByName(late)


PURCHASE_BURSTS_SQL = f"""
WITH sales AS (
    SELECT Customer_Email, Transaction_Date AS sold, {VERDICT_SQL} IS NOT NULL AS failed,
           Transaction_Date IS NULL OR Staged_At > Transaction_Date + INTERVAL 48 HOUR AS late
    FROM raw_sales WHERE Customer_Email IS NOT NULL),
marked AS (
    SELECT *, sold > lag(sold) OVER (PARTITION BY Customer_Email ORDER BY sold) + INTERVAL 30 MINUTE AS starts
    FROM sales WHERE NOT late),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY Customer_Email ORDER BY sold) AS burst FROM marked)
SELECT Customer_Email, min(sold) AS Burst_Start, max(sold) AS Burst_End, count(*) AS Sales, count(*) FILTER (WHERE failed) AS Failed_Sales
FROM numbered GROUP BY Customer_Email, burst HAVING count(*) >= 3
UNION ALL
SELECT Customer_Email, NULL, NULL, count(*), count(*) FILTER (WHERE failed) FROM sales WHERE late GROUP BY Customer_Email
"""
