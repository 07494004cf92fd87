"""Whole refreshes: a nightly audit with all of its reports, and tiers rebuilt from staging history."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.functions.measures import abs_sale_value, money, percent, sale_value
from rowaudit.functions.rules import MALFORMED_EMAIL
from rowaudit.operators.audit import REASON
from rowaudit.operators.checks import VERDICT_SQL
from rowaudit.plans import reports
from rowaudit.plans.jobs import audited_tiers, number_tiers
from rowaudit.sources.schemas import RAW_SALES, TIER_CLEAN, TIER_QUARANTINE
from rowaudit.sources.store import TierStore


def write_reports(raw: DataFrame, clean: DataFrame, quarantine: DataFrame, folder: str) -> None:
    """Write every standard report as Parquet, each to a folder of its name below ``folder``."""
    results = {
        "volume_reconciliation": reports.volume_reconciliation(raw, clean, quarantine),
        "health_score": reports.health_score(clean, quarantine),
        "rejection_breakdown": reports.rejection_breakdown(quarantine),
        "revenue_by_tier": reports.revenue_by_tier(clean, quarantine),
        "top_products": reports.top_products(clean),
        "top_email_domains": reports.top_email_domains(clean),
        "daily_volume": reports.daily_volume(clean),
        "processing_latency": reports.processing_latency(clean),
        "recoverable_revenue": reports.recoverable_revenue(quarantine),
        "product_error_hotspots": reports.product_error_hotspots(quarantine),
        "errors_by_weekday": reports.errors_by_weekday(quarantine),
        "missing_value_records": reports.missing_value_records(quarantine),
        "malformed_email_sample": reports.malformed_email_sample(quarantine),
        "boundary_violations": reports.boundary_violations(quarantine),
        "top_blocked_transactions": reports.top_blocked_transactions(quarantine),
    }
    for name, report in results.items():
        report.write.parquet(posixpath.join(folder, name))


def refresh_summary(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Volumes, health and revenue of staging and the published tiers in one row."""
    nothing = F.lit(None)
    table, value = F.col("table"), F.col("value")
    rows = (
        raw.select(F.lit("raw").alias("table"), nothing.cast("decimal(29,2)").alias("value"), nothing.cast("string").alias("reason"))
        .unionByName(clean.select(F.lit("clean").alias("table"), sale_value().alias("value"), nothing.cast("string").alias("reason")))
        .unionByName(quarantine.select(F.lit("quarantine").alias("table"), abs_sale_value().alias("value"), F.col(REASON).alias("reason")))
    )
    sums = rows.agg(
        F.count_if(table == "raw").alias("Raw_Ingested"),
        F.count_if(table == "clean").alias("Gold_Clean"),
        F.count_if(table == "quarantine").alias("DeadLetter_Quarantine"),
        money(F.sum(F.when(table == "clean", value))).alias("Validated_Revenue"),
        money(F.sum(F.when(table == "quarantine", value))).alias("Blocked_Revenue"),
        money(F.sum(F.when(F.col("reason") == MALFORMED_EMAIL, value))).alias("Recoverable_Revenue"),
    )
    good, total = F.col("Gold_Clean"), F.col("Gold_Clean") + F.col("DeadLetter_Quarantine")
    return sums.select(
        "Raw_Ingested",
        "Gold_Clean",
        "DeadLetter_Quarantine",
        percent(good, total).alias("Health_Score_Percentage"),
        reports.status(good, total).alias("System_Status"),
        "Validated_Revenue",
        "Blocked_Revenue",
        "Recoverable_Revenue",
    )


AUDIT_AND_REPORT_SQL = f"""
WITH v AS (SELECT *, {VERDICT_SQL} AS reason, Quantity * Unit_Price AS value FROM raw_sales),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS good,
             sum(value) FILTER (WHERE reason IS NULL) AS validated,
             sum(abs(value)) FILTER (WHERE reason IS NOT NULL) AS blocked,
             sum(abs(value)) FILTER (WHERE reason = 'Malformed Email') AS recoverable FROM v)
SELECT n AS Raw_Ingested, good AS Gold_Clean, n - good AS DeadLetter_Quarantine,
       CAST((good * 20000 + n) // (2 * n) * 0.01 AS DECIMAL(5,2)) AS Health_Score_Percentage,
       CASE WHEN good * 100 >= n * 90 THEN 'OPTIMAL' WHEN good * 100 >= n * 70 THEN 'DEGRADED' ELSE 'CRITICAL' END AS System_Status,
       validated AS Validated_Revenue, blocked AS Blocked_Revenue, recoverable AS Recoverable_Revenue
FROM s
"""


def backfill_daily_runs(raw: DataFrame, target: str) -> DataFrame:
    """Rebuild both tiers of the store at ``target`` as if staging had been audited every day; returns the run log.

    A row's processing time is the midnight that ends its staging day. All days
    are published together and replace what the store held, so a rerun after a stop
    repeats nothing. The log is saved beside the tiers, under the name of their run.
    """
    spark = raw.sparkSession
    store = TierStore(spark, target)
    midnight = F.date_add(F.to_date("Staged_At"), 1).cast("timestamp_ntz")
    tiered = audited_tiers(raw.select(*RAW_SALES.fieldNames())).withColumn("Midnight", midnight)
    published = store.write(number_tiers(tiered, F.col("Midnight")), dense=True)
    clean, quarantined = F.count_if(F.col("Tier") == TIER_CLEAN), F.count_if(F.col("Tier") == TIER_QUARANTINE)
    days = published.groupBy(F.date_sub(F.to_date("Processed_At"), 1).alias("Run_Date")).agg(
        F.count("*").alias("Rows_Extracted"), clean.alias("Rows_Clean"), quarantined.alias("Rows_Quarantined")
    )
    so_far = Window.orderBy("Run_Date")  # one row a day
    log = days.withColumn("Total_Clean", F.sum("Rows_Clean").over(so_far)).withColumn("Total_Quarantine", F.sum("Rows_Quarantined").over(so_far))
    total = F.col("Total_Clean") + F.col("Total_Quarantine")
    log = log.withColumn("Health_Score_Percentage", percent(F.col("Total_Clean"), total))
    folder = posixpath.join(target, "run_logs", store.runs()[-1].run)
    log.write.parquet(folder)
    return spark.read.schema(log.schema).parquet(folder)


BACKFILL_DAILY_RUNS_SQL = f"""
WITH d AS (SELECT CAST(Staged_At AS DATE) AS Run_Date, count(*) AS n, count(*) FILTER (WHERE {VERDICT_SQL} IS NULL) AS good
           FROM raw_sales GROUP BY 1),
t AS (SELECT *, sum(good) OVER (ORDER BY Run_Date) AS c, sum(n - good) OVER (ORDER BY Run_Date) AS q FROM d)
SELECT Run_Date, n AS Rows_Extracted, good AS Rows_Clean, n - good AS Rows_Quarantined, c AS Total_Clean, q AS Total_Quarantine,
       CAST((c * 20000 + c + q) // (2 * (c + q)) * 0.01 AS DECIMAL(5,2)) AS Health_Score_Percentage
FROM t
"""
