"""Named jobs over a folder of sales tables.

Each function takes a SparkSession and a folder holding ``raw_sales``,
``clean_sales`` and ``quarantine_sales`` (Parquet), runs one job over the
whole tables and returns its result as a DataFrame. Jobs that write (publish,
export, stage, stream) put their output in a fresh folder under the
cluster's shared ``spark.checkpoint.dir``, or in the ``target`` that they are
given, and return what they read back. They can be repeated into one target;
``sources.outputs.latest_output`` tells where the files of the last complete run are. A target that an audit published to can
be passed to every report in place of the folder.

Jobs that stamp a processing time use the time the job is started unless a
``run_time`` is given.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.rules import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
)
from rowaudit.operators import checks
from rowaudit.operators import audit
from rowaudit.operators.audit import classify, label_tiers
from rowaudit.operators.numbering import number_rows
from rowaudit.plans import causes, history, jobs, mart, prices, refresh, reports, review
from rowaudit.session import new_run_folder, path_exists
from rowaudit.sources import synthetic
from rowaudit.sources import tables as io
from rowaudit.sources.outputs import new_output
from rowaudit.sources.schemas import (
    PUBLISHED_TIERS,
    RAW_SALES,
    SALES_COLUMNS,
    TIER_CLEAN,
    TIER_QUARANTINE,
)
from rowaudit.streaming import audit_stream as streams
from rowaudit.streaming import bursts, repeats


def _tables(spark: SparkSession, folder: str) -> io.SalesTables:
    return io.SalesTables(spark, folder)


def _refuse_overlap(folder: str, target: str | None) -> None:
    """Raise if a job would write into one of the tables that it reads."""
    if target:
        for name in ("raw_sales", "clean_sales", "quarantine_sales"):
            table = posixpath.normpath(posixpath.join(folder, f"{name}.parquet"))
            if f"{posixpath.normpath(target)}/".startswith(f"{table}/"):
                raise ValueError(f"the target {target} lies in the source table {table}")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---------------------------------------------------------------- sources


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row and column under the declared schema."""
    return _tables(spark, folder).raw()


def scan_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tiers in one frame, with Tier and Row_ID; a missing tier fails."""
    t = _tables(spark, folder)
    return io.stored_to_published(t.clean(), t.quarantine())


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Staging cast to the declared types; fails on any over-long text value."""
    return checks.conform(_tables(spark, folder).raw(), RAW_SALES)


def conform_or_reject(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Staging rows in their declared types, with over-long rows in an output of their own.

    Writes both outputs below ``target`` (a new folder by default) and reads them back.
    """
    routed = checks.route_by_width(_tables(spark, folder).raw(), RAW_SALES)
    with new_output(spark, target or new_run_folder(spark, "conform")) as run:
        routed.write.partitionBy("Output").parquet(run)
    return spark.read.schema(routed.schema).parquet(run).select(*routed.columns)


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose product name or e-mail exceeds its declared width."""
    return checks.width_violations(_tables(spark, folder).raw())


def stage_overwrite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write staging rows as a new staging table and read it back."""
    _refuse_overlap(folder, target)
    target = target or posixpath.join(new_run_folder(spark, "staging"), "raw_sales")
    io.stage_overwrite(_tables(spark, folder).raw(), target)
    return io.read_table(spark, target, RAW_SALES)


def jdbc_roundtrip(
    spark: SparkSession, folder: str, url: str, table: str = "raw_sales", properties: dict[str, str] | None = None
) -> DataFrame:
    """Write staging rows to a database table (replacing its rows) and read them back in parallel.

    Needs a reachable database at ``url``; not part of the folder-only jobs.
    """
    from rowaudit.sources import jdbc

    jdbc.write_table(_tables(spark, folder).raw(), url, table, properties)
    return jdbc.read_table(spark, url, table, RAW_SALES, "Transaction_ID", properties=properties)


def publish_tiers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the stored tiers as a new pair and read the pair back."""
    t = _tables(spark, folder)
    _refuse_overlap(folder, target)
    target = target or posixpath.join(new_run_folder(spark, "publish"), "tiers")
    io.publish(io.stored_to_published(t.clean(), t.quarantine()), target)
    return io.read_published(spark, target)


def export_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export each non-empty tier as CSV and read the files back."""
    t = _tables(spark, folder)
    out = target or new_run_folder(spark, "export")
    written = io.export_csv({TIER_CLEAN: t.clean(), TIER_QUARANTINE: t.quarantine()}, out)
    back = {tier: io.read_csv_export(spark, out, tier) for tier in written}
    empty = spark.createDataFrame([], PUBLISHED_TIERS)
    clean = back.get(TIER_CLEAN, spark.createDataFrame([], io.TIER_SCHEMA[TIER_CLEAN]))
    quarantine = back.get(TIER_QUARANTINE, spark.createDataFrame([], io.TIER_SCHEMA[TIER_QUARANTINE]))
    return empty.unionByName(io.stored_to_published(clean, quarantine))


# ---------------------------------------------------------------- rules


def classify_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row with the label of the first rule it fails."""
    return classify(_tables(spark, folder).raw())


def _rule(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return checks.failing(_tables(spark, folder).raw(), checks.rule_named(label))


def rule_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows failing the completeness rule alone."""
    return _rule(spark, folder, MISSING_VALUES)


def rule_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose quantity is zero or negative."""
    return _rule(spark, folder, INVALID_QUANTITY)


def rule_price(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with a negative unit price."""
    return _rule(spark, folder, INVALID_PRICE)


def rule_email(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose e-mail is null or malformed."""
    return _rule(spark, folder, MALFORMED_EMAIL)


def split_clean_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows routed to a tier; the reason is null exactly in clean."""
    return label_tiers(classify(_tables(spark, folder).raw()))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an audit of staging extracts, passes and quarantines."""
    return checks.run_counts(classify(_tables(spark, folder).raw()))


def rule_failure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: rows failing it alone, rows it labels, rows failing others too."""
    return checks.rule_failure_matrix(_tables(spark, folder).raw())


def rule_combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows per exact set of failing rules."""
    return checks.rule_combination_counts(_tables(spark, folder).raw())


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Null and empty counts per sales column in staging."""
    return checks.missing_by_column(_tables(spark, folder).raw())


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids staged more than once and how many versions they have."""
    return checks.duplicate_transactions(_tables(spark, folder).raw())


def tier_multiset_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose copies differ between staging and the two tiers."""
    t = _tables(spark, folder)
    return checks.tier_multiset_check(t.raw(), t.clean(), t.quarantine())


def reaudit_clean_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-tier rows that no longer pass the rules."""
    return checks.reaudit_clean_tier(_tables(spark, folder).clean())


def reaudit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows whose verdict today differs from the stored reason."""
    return checks.reaudit_quarantine(_tables(spark, folder).quarantine())


def reason_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored reason, how many quarantined rows now fail otherwise or pass."""
    return checks.reason_drift(_tables(spark, folder).quarantine())


def repeated_tier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows stored more than once within a published tier."""
    t = _tables(spark, folder)
    return checks.repeated_tier_rows(t.clean(), t.quarantine())


# ---------------------------------------------------------------- audit runs


def stamp_processed_at(spark: SparkSession, folder: str, run_time=None) -> DataFrame:
    """Staging rows with one processing time for the whole run."""
    return audit.stamp_processed_at(_tables(spark, folder).raw(), run_time or _now())


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows routed to tiers and numbered 1..N per tier without gaps."""
    tiered = jobs.audited_tiers(_tables(spark, folder).raw())
    numbered = number_rows(tiered, "Row_ID", group="Tier")
    return numbered.select("Tier", "Row_ID", *SALES_COLUMNS)


def audit_run(spark: SparkSession, folder: str, run_time=None, target: str | None = None) -> DataFrame:
    """The nightly audit: publish both tiers from staging and read them back.

    Empty staging writes nothing; the result is then empty.
    """
    _refuse_overlap(folder, target)
    target = target or posixpath.join(new_run_folder(spark, "audit"), "tiers")
    counts = jobs.audit_run(_tables(spark, folder).raw(), target, run_time or _now())
    if not counts.written:
        return spark.createDataFrame([], PUBLISHED_TIERS)
    return io.read_published(spark, target)


def audit_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What an audit of staging would produce; writes nothing."""
    return jobs.dry_run(_tables(spark, folder).raw())


def _latest(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def incremental_audit(spark: SparkSession, folder: str, mark=None, run_time=None, target: str | None = None) -> DataFrame:
    """Audit rows staged after the mark and append them to the stored tiers.

    The tiers are those of the store at ``target``; a new store takes them over
    from the folder. The mark defaults to the folder's latest processing time, and
    later runs go on where the last one ended.
    """
    t = _tables(spark, folder)
    _refuse_overlap(folder, target)
    base = io.stored_to_published(t.clean(), t.quarantine())
    mark = mark or _latest(base, "Processed_At") or dt.datetime(1900, 1, 1)
    target = target or posixpath.join(new_run_folder(spark, "incremental"), "tiers")
    return jobs.incremental_audit(spark, t.raw(), base, target, mark, run_time or _now())


def release_repaired_rows(spark: SparkSession, folder: str, run_time=None, target: str | None = None) -> DataFrame:
    """Move quarantined rows that now pass into the clean tier.

    The new pair replaces that of the store at ``target``. If there is one already,
    its tiers are used and not the folder's, so a rerun releases nothing twice.
    """
    _refuse_overlap(folder, target)
    target = target or posixpath.join(new_run_folder(spark, "release"), "tiers")
    t = _tables(spark, target if io.TierStore(spark, target).exists() else folder)
    clean, quarantine = t.clean(), t.quarantine()
    released = jobs.released_rows(clean, quarantine, run_time or _now())
    io.publish(jobs.tiers_after_release(clean, quarantine, released), target)
    return released


def merge_into_tiers(spark: SparkSession, folder: str, run_time=None, target: str | None = None) -> DataFrame:
    """Merge staging into the tiers so that each sale counts once, in its last staged version.

    The tiers are those of the store at ``target``; a new store takes them over from
    the folder. Returns both tiers afterwards.
    """
    _refuse_overlap(folder, target)
    t = _tables(spark, folder)
    target = target or posixpath.join(new_run_folder(spark, "merge"), "tiers")
    return history.merge_into_tiers(t.raw(), io.stored_to_published(t.clean(), t.quarantine()), target, run_time or _now())


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each staged sale, with the period in which it was on record."""
    return history.transaction_history(_tables(spark, folder).raw())


def build_sales_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean sales as a fact table with product and customer dimensions, below ``target`` (a new folder by default)."""
    _refuse_overlap(folder, target)
    return mart.build_sales_mart(_tables(spark, folder).clean(), target or new_run_folder(spark, "mart"))


def audit_and_report(
    spark: SparkSession, folder: str, run_time=None, target: str | None = None, out: str | None = None
) -> DataFrame:
    """The whole nightly refresh: audit staging, publish both tiers, and write every report from them.

    The tiers go to the store at ``target`` and the reports to ``out`` (new folders by
    default). Without staged rows the tiers stay as they are. Returns one summary row.
    """
    raw = _tables(spark, folder).raw()
    target = target or posixpath.join(new_run_folder(spark, "refresh"), "tiers")
    audit_run(spark, folder, run_time, target)
    t = _tables(spark, target if io.TierStore(spark, target).exists() else folder)
    clean, quarantine = t.clean(), t.quarantine()
    with new_output(spark, out or new_run_folder(spark, "reports")) as run:
        refresh.write_reports(raw, clean, quarantine, run)
    return refresh.refresh_summary(raw, clean, quarantine)


def backfill_daily_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild both tiers from staging history, one run per staging day, and return the log of runs."""
    _refuse_overlap(folder, target)
    target = target or posixpath.join(new_run_folder(spark, "backfill"), "tiers")
    return refresh.backfill_daily_runs(_tables(spark, folder).raw(), target)


def compare_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """How many transactions a fresh audit of staging would move between the tiers; writes nothing."""
    t = _tables(spark, folder)
    return review.compare_last_run(t.raw(), t.clean(), t.quarantine())


def dashboard_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Health row of the stored tiers; reason counts and CSV files as side outputs.

    Side outputs go to ``out`` (a new folder by default): ``reason_frequencies``
    as Parquet, and ``validated_sales`` / ``quarantine_sales`` as CSV.
    """
    t = _tables(spark, folder)
    clean, quarantine = t.clean(), t.quarantine()
    with new_output(spark, out or new_run_folder(spark, "dashboard")) as run:
        reports.reason_frequencies(quarantine).write.parquet(posixpath.join(run, "reason_frequencies"))
        io.export_csv({TIER_CLEAN: clean, TIER_QUARANTINE: quarantine}, run)
    return reports.health_summary(clean, quarantine)


# ---------------------------------------------------------------- review


def price_outliers(spark: SparkSession, folder: str, k: float = 3) -> DataFrame:
    """Clean rows priced more than k times above or below the product's usual price."""
    return review.price_outliers(_tables(spark, folder).clean(), k)


def email_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The known address behind each malformed one, where a single edit leads to just one."""
    t = _tables(spark, folder)
    return review.email_repair_suggestions(t.clean(), t.quarantine())


def steward_worklists(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quarantine tier as one worklist per reason, most valuable rows first.

    Each worklist is a folder below ``target`` (a new folder by default), its files
    and their rows in order of priority.
    """
    worklists = review.steward_worklists(_tables(spark, folder).quarantine())
    order = ["Worklist", "Priority", "Quarantine_ID"]
    listed = worklists.withColumn("Worklist", F.col("Rejection_Reason")).repartitionByRange(*order).sortWithinPartitions(*order)
    with new_output(spark, target or new_run_folder(spark, "worklists")) as run:
        listed.write.partitionBy("Worklist").parquet(run)
    return spark.read.schema(worklists.schema).parquet(run).select(*worklists.columns)


# ---------------------------------------------------------------- reports


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of staging and both tiers in one row."""
    t = _tables(spark, folder)
    return reports.volume_reconciliation(t.raw(), t.clean(), t.quarantine())


def health_score(spark: SparkSession, folder: str) -> DataFrame:
    """Tier counts and clean share as a two-place percentage."""
    t = _tables(spark, folder)
    return reports.health_score(t.clean(), t.quarantine())


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard health row."""
    t = _tables(spark, folder)
    return reports.health_summary(t.clean(), t.quarantine())


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per stored reason and its share."""
    return reports.rejection_breakdown(_tables(spark, folder).quarantine())


def reason_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored reason occurs."""
    return reports.reason_frequencies(_tables(spark, folder).quarantine())


def blocked_revenue_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked rows and value per stored reason."""
    return reports.blocked_revenue_by_reason(_tables(spark, folder).quarantine())


def recoverable_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Value blocked only by malformed e-mail addresses."""
    return reports.recoverable_revenue(_tables(spark, folder).quarantine())


def revenue_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Validated and blocked revenue, two rows."""
    t = _tables(spark, folder)
    return reports.revenue_by_tier(t.clean(), t.quarantine())


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five clean-tier products with the highest revenue."""
    return reports.top_products(_tables(spark, folder).clean())


def top_products_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Top products with names folded for case and trailing spaces."""
    return reports.top_products_folded(_tables(spark, folder).clean())


def product_revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Validated beside blocked revenue per product."""
    t = _tables(spark, folder)
    return reports.product_revenue_at_risk(t.clean(), t.quarantine())


def top_email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Five e-mail domains with the most clean rows."""
    return reports.top_email_domains(_tables(spark, folder).clean())


def malformed_email_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most recently processed malformed-e-mail rejections."""
    return reports.malformed_email_sample(_tables(spark, folder).quarantine())


def boundary_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten quantity or price rejections with the lowest price and quantity."""
    return reports.boundary_violations(_tables(spark, folder).quarantine())


def top_blocked_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten quarantined rows of largest absolute value."""
    return reports.top_blocked_transactions(_tables(spark, folder).quarantine())


def missing_value_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing-value rejection, newest transaction first."""
    return reports.missing_value_records(_tables(spark, folder).quarantine())


def processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min and max hour latency from sale to processing."""
    return reports.processing_latency(_tables(spark, folder).clean())


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per processing day."""
    return reports.daily_volume(_tables(spark, folder).clean())


def health_by_processing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each tier and health per processing day."""
    t = _tables(spark, folder)
    return reports.health_by_processing_day(t.clean(), t.quarantine())


def errors_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per transaction weekday."""
    return reports.errors_by_weekday(_tables(spark, folder).quarantine())


def rejection_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per transaction day and reason."""
    return reports.rejection_trend_by_day(_tables(spark, folder).quarantine())


def product_error_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Five (product, reason) pairs with the most rejections."""
    return reports.product_error_hotspots(_tables(spark, folder).quarantine())


def customer_error_hotspots(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k (default ten) addresses with the most rejections and their dominant reason."""
    return reports.customer_error_hotspots(_tables(spark, folder).quarantine(), k=k)


def approx_distinct_customers_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per domain in the clean tier."""
    return reports.approx_distinct_customers_by_domain(_tables(spark, folder).clean())


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles over the clean tier."""
    return reports.approx_latency_quantiles(_tables(spark, folder).clean())


def sampled_health_estimate(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Health score estimated from a random sample (default 1 %) of both tiers."""
    t = _tables(spark, folder)
    return reports.sampled_health_estimate(t.clean(), t.quarantine(), fraction=fraction, seed=seed)


# ---------------------------------------------------------------- causes


def resubmission_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each quarantined row, the same buyer's next valid staged sale of the same product."""
    t = _tables(spark, folder)
    return review.resubmission_matches(t.raw(), t.quarantine())


def failure_drivers(spark: SparkSession, folder: str, least_rows: int = 20, deviations: int = 5) -> DataFrame:
    """Combinations of product, domain, weekday and hour in which staged sales fail unusually often."""
    return causes.failure_drivers(_tables(spark, folder).raw(), least_rows, deviations)


def reason_change_points(spark: SparkSession, folder: str, penalty: float | None = None) -> DataFrame:
    """Periods in which each reason's share of the staged sales stays alike."""
    return causes.reason_change_points(_tables(spark, folder).raw(), penalty)


def audit_sample(spark: SparkSession, folder: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """A weighted sample of ``size`` sales per tier and reason, from which auditors can estimate revenue."""
    t = _tables(spark, folder)
    return review.audit_sample(t.clean(), t.quarantine(), size, seed)


def price_quantiles_by_period(
    spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None, summaries: str | None = None
) -> DataFrame:
    """Each product's usual price range from the ``first`` to the ``last`` day (all days by default).

    The answer comes from daily summaries in the folder ``summaries``. They are written
    first if it doesn't exist yet, or to a new folder if none is given.
    """
    summaries = summaries or new_run_folder(spark, "daily-prices")
    if not path_exists(spark, posixpath.join(summaries, "_SUCCESS")):
        prices.daily_prices(_tables(spark, folder).clean()).write.parquet(summaries)
    return prices.price_quantiles(spark.read.schema(prices.DAILY_PRICES).parquet(summaries), first, last)


# ---------------------------------------------------------------- streams


# Files per micro-batch when streaming staging, so a large backlog is taken
# in bounded batches.
STREAM_FILES_PER_BATCH = 1000


def _staging_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_staging_stream(
        spark, _tables(spark, folder).path("raw_sales"), max_files_per_trigger=STREAM_FILES_PER_BATCH
    )


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream staging into append-only clean and quarantine sinks; read them back.

    The sinks and the progress are kept below ``target``: a later call with the
    same target takes in only what was staged since.
    """
    run = target or new_run_folder(spark, "stream-audit")
    sink, checkpoint = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    _run_stream(streams.start_stream_audit(_staging_stream(spark, folder), sink, checkpoint))
    if not path_exists(spark, sink):
        return spark.createDataFrame([], streams.AUDITED)
    return spark.read.schema(streams.AUDITED).parquet(sink).select(*streams.AUDITED.fieldNames())


def _running(spark: SparkSession, folder: str, name: str, build, keys: list[str], target: str | None) -> DataFrame:
    run = target or new_run_folder(spark, name)
    sink, checkpoint = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    counts = build(_staging_stream(spark, folder))
    _run_stream(streams.start_running_counts(counts, sink, checkpoint))
    if not path_exists(spark, sink):
        return spark.createDataFrame([], counts.schema)
    return streams.current_counts(spark, sink, keys)


def stream_health_by_staging_hour(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running clean and quarantined counts per staging hour."""
    counts = _running(spark, folder, "stream-hourly", streams.health_by_staging_hour, ["Window_Start"], target)
    return streams.with_health_percentage(counts)


def stream_rejections_late_aware(
    spark: SparkSession, folder: str, lateness_hours: int = 48, target: str | None = None
) -> DataFrame:
    """Running on-time and late counts per sale day and verdict."""
    counts = _running(
        spark,
        folder,
        "stream-late",
        lambda staged: streams.rejections_late_aware(staged, lateness_hours),
        ["Transaction_Day", "Rejection_Reason"],
        target,
    )
    return counts.select("Transaction_Day", "Rejection_Reason", "On_Time_Rows", "Late_Rows")


def stream_reason_frequencies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running rows per verdict over streamed staging."""
    counts = _running(spark, folder, "stream-reasons", streams.reason_counts, ["Rejection_Reason"], target)
    return counts.select("Rejection_Reason", "Rows")


def stream_repeated_ids(spark: SparkSession, folder: str, days: int = 7, target: str | None = None) -> DataFrame:
    """Streamed sales whose id was staged at most ``days`` before. A later call with the same target goes on from there."""
    run = target or new_run_folder(spark, "stream-repeats")
    sink, checkpoint = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    _run_stream(repeats.start_reports(repeats.repeated_ids(_staging_stream(spark, folder), dt.timedelta(days=days)), sink, checkpoint))
    empty = spark.createDataFrame([], repeats.REPORTS)
    return spark.read.schema(empty.schema).parquet(sink) if path_exists(spark, sink) else empty


def stream_purchase_bursts(
    spark: SparkSession, folder: str, gap_minutes: int = 30, least: int = 3, lateness_hours: int = 48, target: str | None = None
) -> DataFrame:
    """Bursts of streamed sales by one buyer, with how many fail. A later call with the same target goes on from there."""
    run = target or new_run_folder(spark, "stream-bursts")
    sink, checkpoint = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    gap, lateness = dt.timedelta(minutes=gap_minutes), dt.timedelta(hours=lateness_hours)
    _run_stream(bursts.start_counting(_staging_stream(spark, folder), sink, checkpoint, gap, lateness))
    slots = spark.read.schema(bursts.SLOTS).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], bursts.SLOTS)
    return bursts.purchase_bursts(slots, gap, least)


# ---------------------------------------------------------------- test data


def generate_dirty_sales(spark: SparkSession, folder: str) -> DataFrame:
    """A staging extract rebuilt from the clean tier with 15 % of rows faulted."""
    return synthetic.dirty_staging_from_clean(_tables(spark, folder).clean())
