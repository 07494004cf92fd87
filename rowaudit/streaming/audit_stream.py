"""Streaming audit: staged files are classified as they arrive.

``stream_audit`` appends each row to a clean or quarantine sink (Parquet
file sink, exactly once through its commit log). The running counts use a
stateful aggregation in update mode; each micro-batch's changed groups are
written to their own ``batch_id=N`` folder, overwritten if the batch is
replayed after a restart, and the current value of a group is its row in the
highest batch. Progress lives in the checkpoint folder, so a restarted query
resumes where it stopped without counting a row twice.

No watermark is set: late rows must be counted, not dropped. State holds one
entry per group (hour, day and verdict), which grows with the calendar, not
with the number of rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowaudit.functions.measures import percent
from rowaudit.functions.rules import first_failure, sales_rules
from rowaudit.operators.audit import REASON, tier_of
from rowaudit.sources.schemas import RAW_SALES, SALES_COLUMNS
from rowaudit.sources.tables import read_table


#: Layout of the audited rows in the stream's sinks.
AUDITED = T.StructType(
    [
        T.StructField("Tier", T.StringType()),
        *RAW_SALES.fields,
        T.StructField(REASON, T.StringType()),
        T.StructField("Processed_At", T.TimestampNTZType()),
    ]
)


def exact_glob(path: str) -> str:
    """A glob that matches ``path`` and nothing else (its last character in brackets).

    The file stream source treats a plain path as the base folder of the
    data, which fails when the path is a single file; a glob path is not
    taken as the base, so a file and a folder of files both work.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_staging_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged Parquet at ``path`` as a stream, oldest file first.

    ``path`` is a folder that receives staged files, or a single file. Raises if a
    file that is there at the start lacks a column.
    """
    if spark.read.schema(RAW_SALES).parquet(path).inputFiles():
        read_table(spark, path, RAW_SALES)
    reader = spark.readStream.schema(RAW_SALES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def classified_stream(staged: DataFrame) -> DataFrame:
    """Staged rows with Tier and Rejection_Reason."""
    verdict = first_failure(sales_rules())
    return staged.select(tier_of(verdict).alias("Tier"), *RAW_SALES.fieldNames(), verdict.alias(REASON))


def start_stream_audit(staged: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every staged row to ``sink``, partitioned by Tier.

    Processed_At is the micro-batch time. With ``available_now`` the query
    processes what is staged and stops; otherwise it keeps running.
    """
    rows = classified_stream(staged).select(
        "Tier", *SALES_COLUMNS, "Staged_At", REASON, F.localtimestamp().alias("Processed_At")
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("Tier")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _write_updates(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(sink, f"batch_id={batch_id}"))

    return write


def start_running_counts(
    aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, one folder per micro-batch."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_write_updates(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Latest value of every group written by :func:`start_running_counts`."""
    updates = spark.read.parquet(sink)
    latest = Window.partitionBy(*keys)
    return (
        updates.withColumn("_last", F.max("batch_id").over(latest))
        .where(F.col("batch_id") == F.col("_last"))
        .drop("batch_id", "_last")
    )


def health_by_staging_hour(staged: DataFrame) -> DataFrame:
    """Clean and quarantined rows per clock hour of Staged_At (running)."""
    verdict = first_failure(sales_rules())
    return (
        staged.select(F.window("Staged_At", "1 hour").getField("start").alias("Window_Start"), verdict.alias("_v"))
        .groupBy("Window_Start")
        .agg(F.count_if(F.col("_v").isNull()).alias("Clean_Rows"), F.count_if(F.col("_v").isNotNull()).alias("Quarantined_Rows"))
    )


def with_health_percentage(counts: DataFrame) -> DataFrame:
    total = F.col("Clean_Rows") + F.col("Quarantined_Rows")
    return counts.select(
        "Window_Start", "Clean_Rows", "Quarantined_Rows", percent(F.col("Clean_Rows"), total).alias("Health_Score_Percentage")
    )


def rejections_late_aware(staged: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Rows per sale day and verdict, on-time and late counted apart (running).

    Late: staged more than ``lateness_hours`` after the sale, or no sale date.
    """
    verdict = first_failure(sales_rules())
    limit = F.col("Transaction_Date") + F.make_dt_interval(hours=F.lit(lateness_hours))
    late = F.coalesce(F.col("Transaction_Date").isNull() | (F.col("Staged_At") > limit), F.lit(False))
    return (
        staged.select(
            F.col("Transaction_Date").cast("date").alias("Transaction_Day"), verdict.alias(REASON), late.alias("_late")
        )
        .groupBy("Transaction_Day", REASON)
        .agg(F.count_if(~F.col("_late")).alias("On_Time_Rows"), F.count_if(F.col("_late")).alias("Late_Rows"))
    )


def reason_counts(staged: DataFrame) -> DataFrame:
    """Rows per verdict, null standing for clean (running)."""
    verdict = first_failure(sales_rules())
    return staged.select(verdict.alias(REASON)).groupBy(REASON).agg(F.count(F.lit(1)).alias("Rows"))


# DuckDB statements of the streams' final state once all of staging has been
# read, for the test suite.
def _verdict_sql() -> str:
    from rowaudit.operators.checks import VERDICT_SQL

    return VERDICT_SQL


STREAM_REASON_FREQUENCIES_SQL = f"""
SELECT v AS Rejection_Reason, count(*) AS Rows FROM (SELECT {_verdict_sql()} AS v FROM raw_sales) GROUP BY 1
"""

STREAM_REJECTIONS_LATE_AWARE_SQL = f"""
WITH f AS (SELECT CAST(Transaction_Date AS DATE) AS d, {_verdict_sql()} AS v,
                  Transaction_Date IS NULL OR Staged_At > Transaction_Date + INTERVAL 48 HOUR AS late
           FROM raw_sales)
SELECT d AS Transaction_Day, v AS Rejection_Reason, count(*) FILTER (WHERE NOT late) AS On_Time_Rows,
       count(*) FILTER (WHERE late) AS Late_Rows
FROM f GROUP BY 1, 2
"""

STREAM_HEALTH_BY_STAGING_HOUR_SQL = f"""
WITH f AS (SELECT date_trunc('hour', Staged_At) AS h, {_verdict_sql()} AS v FROM raw_sales),
g AS (SELECT h, count(*) FILTER (WHERE v IS NULL) AS cl, count(*) FILTER (WHERE v IS NOT NULL) AS qu
      FROM f GROUP BY h)
SELECT h AS Window_Start, cl AS Clean_Rows, qu AS Quarantined_Rows,
       CAST((cl * 20000 + (cl + qu)) // (2 * (cl + qu)) * 0.01 AS DECIMAL(5,2)) AS Health_Score_Percentage
FROM g
"""
