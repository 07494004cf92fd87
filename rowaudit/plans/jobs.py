"""Audit jobs: the full run, a dry run, incremental runs and releases.

A run classifies each staged row once and saves the rows sorted by tier within
each partition. They are then numbered from block offsets and published to a
store of runs, which readers see only when it is complete. Rows are never
shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.functions.measures import percent
from rowaudit.functions.rules import Rule, first_failure, sales_rules
from rowaudit.operators.audit import REASON, classify, label_tiers, timestamp_ntz
from rowaudit.operators.checks import VERDICT_SQL
from rowaudit.operators.numbering import number_rows
from rowaudit.plans.reports import status
from rowaudit.session import checkpointed
from rowaudit.sources.schemas import (
    PUBLISHED_TIERS,
    RAW_SALES,
    SALES_COLUMNS,
    TIER_CLEAN,
    TIER_QUARANTINE,
)
from rowaudit.sources.store import TierStore
from rowaudit.sources.tables import published_to_stored

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """What an audit run extracted, passed and quarantined."""

    rows_extracted: int
    rows_clean: int
    rows_quarantined: int
    written: bool


def run_counts_of(published: DataFrame) -> RunCounts:
    """Rows extracted, clean and quarantined of a run; ``written`` is true when there are any."""
    rows = {row.Tier: row["count"] for row in published.groupBy("Tier").count().collect()}
    clean, quarantined = rows.get(TIER_CLEAN, 0), rows.get(TIER_QUARANTINE, 0)
    log.info("extracted %s, clean %s, quarantined %s", clean + quarantined, clean, quarantined)
    return RunCounts(clean + quarantined, clean, quarantined, clean + quarantined > 0)


def audited_tiers(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Staging rows with Tier and Rejection_Reason, every row kept unrepaired.

    Takes the staging columns present (Staged_At may be absent).
    """
    return label_tiers(classify(raw.select(*[c for c in RAW_SALES.fieldNames() if c in raw.columns]), rules))


def number_tiers(tiered: DataFrame, run_time, starts: DataFrame | None = None) -> DataFrame:
    """Published-layout rows: Row_ID numbered per tier, Processed_At = run time.

    ``starts`` (Tier, _start) continues numbering after existing ids.
    """
    numbered = number_rows(tiered, "Row_ID", start=starts if starts is not None else 1, group="Tier")
    return numbered.select(
        "Tier", "Row_ID", *SALES_COLUMNS, REASON, timestamp_ntz(run_time).alias("Processed_At")
    )


def audit_run(raw: DataFrame, target: str, run_time, rules: Sequence[Rule] | None = None) -> RunCounts:
    """Audit staging and replace the published tiers of the store at ``target``.

    Empty staging publishes nothing and leaves the previous tiers in place. So
    does a run that fails, or whose ids are not 1 to each tier's row count.
    """
    published = number_tiers(audited_tiers(raw, rules), run_time)
    if published.isEmpty():
        return RunCounts(0, 0, 0, False)
    return run_counts_of(TierStore(raw.sparkSession, target).write(published, dense=True))


def audit_run_jdbc(
    spark,
    url: str,
    staging_table: str,
    clean_table: str,
    quarantine_table: str,
    run_time,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    rules: Sequence[Rule] | None = None,
) -> RunCounts:
    """The audit against a database: read staging over JDBC, reload both tier tables.

    Staging is read in ``num_partitions`` ranges of Transaction_ID and
    saved before it is numbered, since a database may return rows in another
    order when a read is retried. Empty staging
    leaves both tables as they are. Otherwise each table is emptied
    (TRUNCATE) and loaded in batches of 10,000 rows. The two loads are two
    transactions, not one.
    """
    from rowaudit.sources import jdbc

    staged_schema = RAW_SALES[:6]
    staged = jdbc.read_table(spark, url, staging_table, staged_schema, "Transaction_ID", num_partitions, properties)
    # The numbered rows are saved, so both loads see the same numbering.
    published = number_tiers(audited_tiers(staged, rules), run_time)
    result = run_counts_of(published)
    if not result.written:
        return result
    jdbc.write_table(published_to_stored(published, TIER_CLEAN), url, clean_table, properties)
    jdbc.write_table(published_to_stored(published, TIER_QUARANTINE), url, quarantine_table, properties)
    return result


def dry_run(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """What an audit would produce, in one row; nothing is written."""
    verdict = first_failure(list(rules or sales_rules()))
    counts = raw.select(verdict.alias("_v")).agg(
        F.count(F.lit(1)).alias("Rows_Read"), F.count_if(F.col("_v").isNull()).alias("Clean_Rows")
    )
    return counts.select(
        "Rows_Read",
        "Clean_Rows",
        (F.col("Rows_Read") - F.col("Clean_Rows")).alias("Quarantined_Rows"),
        percent(F.col("Clean_Rows"), F.col("Rows_Read")).alias("Health_Score_Percentage"),
        status(F.col("Clean_Rows"), F.col("Rows_Read")).alias("System_Status"),
    )


def next_ids(published: DataFrame) -> DataFrame:
    """(Tier, _start): one past each tier's highest stored id; a tier absent starts at 1."""
    return published.groupBy("Tier").agg((F.max("Row_ID") + 1).alias("_start"))


def incremental_rows(
    raw: DataFrame, stored: DataFrame | None, mark, run_time, rules: Sequence[Rule] | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Rows staged after ``mark``, audited and numbered on from the stored ids.

    ``stored`` holds the existing tiers in published layout; only its ids
    are read (or pass ``starts`` from :func:`next_ids` directly). Repeated
    staged rows are kept, each with its own id.
    """
    new = raw.where(F.col("Staged_At") > timestamp_ntz(mark))
    tiered = audited_tiers(new, rules)
    return number_tiers(tiered, run_time, starts=starts if starts is not None else next_ids(stored))


def incremental_audit(
    spark, raw: DataFrame, base: DataFrame, target: str, mark, run_time, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Append the rows staged since the last run to the store at ``target``; returns them as read back.

    A new store first takes over ``base``, the tiers as last published. Each run
    notes the latest staging time it read, and the next starts there even if its
    ``mark`` is earlier, so no row is appended twice. Rows already stored keep
    their ids and times. Rows that land later must carry later staging times.
    """
    store = TierStore(spark, target)
    if not store.exists():
        store.write(base)
    read_until = [run.staged_until for run in store.runs() if run.staged_until]
    lower = max([mark, *read_until])
    upper = raw.agg(F.max("Staged_At")).first()[0]
    if upper is None or upper <= lower:
        return spark.createDataFrame([], PUBLISHED_TIERS)
    starts = checkpointed(next_ids(store.read()))
    new = incremental_rows(raw.where(F.col("Staged_At") <= timestamp_ntz(upper)), None, lower, run_time, rules, starts=starts)
    return store.write(new, replace=False, staged_until=upper)


def released_rows(
    clean: DataFrame, quarantine: DataFrame, run_time, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Quarantined rows that pass every rule today, with new clean ids.

    New ids continue after the highest Clean_ID. Stale reasons of rows that
    still fail are left as they are.
    """
    verdict = first_failure(list(rules or sales_rules()))
    passing = quarantine.where(verdict.isNull())
    start = clean.agg((F.coalesce(F.max("Clean_ID"), F.lit(0)) + 1).alias("_start"))
    numbered = number_rows(passing, "New_Clean_ID", start=start)
    return numbered.select(
        "Quarantine_ID",
        "New_Clean_ID",
        *SALES_COLUMNS,
        F.col(REASON).alias("Previous_Reason"),
        timestamp_ntz(run_time).alias("Processed_At"),
    )


def tiers_after_release(clean: DataFrame, quarantine: DataFrame, released: DataFrame, rules=None) -> DataFrame:
    """The new published pair: clean plus released rows, quarantine minus them.

    Rows leave quarantine by the same verdict that released them, so no
    join against the released set is needed.
    """
    verdict = first_failure(list(rules or sales_rules()))
    kept_clean = clean.select(
        F.lit(TIER_CLEAN).alias("Tier"), F.col("Clean_ID").alias("Row_ID"), *SALES_COLUMNS,
        F.lit(None).cast("string").alias(REASON), "Processed_At",
    )
    moved = released.select(
        F.lit(TIER_CLEAN).alias("Tier"), F.col("New_Clean_ID").alias("Row_ID"), *SALES_COLUMNS,
        F.lit(None).cast("string").alias(REASON), "Processed_At",
    )
    still_failing = quarantine.where(verdict.isNotNull()).select(
        F.lit(TIER_QUARANTINE).alias("Tier"), F.col("Quarantine_ID").alias("Row_ID"), *SALES_COLUMNS,
        REASON, "Processed_At",
    )
    return kept_clean.unionByName(moved).unionByName(still_failing).select(*PUBLISHED_TIERS.fieldNames())


# DuckDB statement of the dry run's single row, for the test suite.
AUDIT_DRY_RUN_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE v IS NULL) AS cl
           FROM (SELECT {verdict} AS v FROM raw_sales))
SELECT n AS Rows_Read, cl AS Clean_Rows, n - cl AS Quarantined_Rows,
       CASE WHEN n > 0 THEN CAST((cl * 20000 + n) // (2 * n) * 0.01 AS DECIMAL(5,2)) END AS Health_Score_Percentage,
       CASE WHEN n > 0 AND cl * 100 >= n * 90 THEN 'OPTIMAL' WHEN n > 0 AND cl * 100 >= n * 70 THEN 'DEGRADED'
            ELSE 'CRITICAL' END AS System_Status
FROM c
""".format(verdict=VERDICT_SQL)
