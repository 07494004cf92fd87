"""What was on record for each sale, and tiers in which each sale counts once.

A sale is often staged again: copied by a second load, or resubmitted with other
values. ``transaction_history`` keeps all of its versions; ``merged_tiers`` publishes
only the last one. The ``*_SQL`` constants state what a job returns as DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.functions.rules import Rule
from rowaudit.operators.audit import classify, timestamp_ntz
from rowaudit.operators.checks import VERDICT_SQL
from rowaudit.plans.jobs import audited_tiers, next_ids, number_tiers
from rowaudit.session import checkpointed, saved
from rowaudit.sources.schemas import PUBLISHED_TIERS, SALES_COLUMNS
from rowaudit.sources.store import TierStore

ID = "Transaction_ID"
#: What makes a version of a sale, in the order that decides between rows staged at one time.
VALUES = [column for column in SALES_COLUMNS if column != ID]


def transaction_history(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every version of each staged sale, with its period of validity, copies and verdict.

    Neighbouring rows of an id with the same values are one version. Rows without
    an id are left out. The rows are sorted once over all ids and cut into ranges, so one id
    may hold any share of them. Each range finds its own pieces of versions; what it must know
    of other ranges is a few rows of each, so no row is shuffled again.
    """
    order = [ID, "Staged_At", *VALUES]
    sale = F.struct(ID, *VALUES)
    rows = raw.where(F.col(ID).isNotNull()).groupBy(*order).agg(F.count("*").alias("Copies"))
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())

    within = Window.partitionBy("_range").orderBy(*order)
    marked = ranges.withColumn("_new", (~sale.eqNullSafe(F.lag(sale).over(within))).cast("long"))
    numbered = marked.withColumn("_piece", F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("_range", "_piece", ID, *VALUES).agg(F.min("Staged_At").alias("Valid_From"), F.sum("Copies").alias("Copies"))
    of_id = Window.partitionBy("_range", ID).orderBy("_piece")
    found = found.withColumns({"_first": F.first("_piece").over(of_id), "Valid_To": F.lead("Valid_From").over(of_id)})
    pieces = saved(found, "version-pieces")

    # The first two pieces and the last one of each range tell how versions and ids go on from range to range.
    sizes = pieces.groupBy("_range").agg(F.max("_piece").alias("_pieces"))
    edges = saved(pieces.join(F.broadcast(sizes), "_range").where("_piece <= 2 or _piece = _pieces"), "range-edges")
    in_order = Window.orderBy("_range")
    ends = edges.where("_piece = _pieces").select("_range", F.lag(sale).over(in_order).alias("_carried"))
    borders = edges.where("_piece = 1").join(ends, "_range").withColumn("_continued", sale.eqNullSafe(F.col("_carried")).cast("long"))
    shift = F.sum(F.col("_pieces") - F.col("_continued")).over(in_order) - F.col("_pieces")
    borders = F.broadcast(saved(borders.select("_range", "_continued", shift.alias("_shift")), "range-borders"))

    def placed(some: DataFrame) -> DataFrame:
        """Pieces with numbers that count the versions of all ranges."""
        shifted = {"_number": F.col("_piece") + F.col("_shift"), "_first": F.col("_first") + F.col("_shift")}
        return some.join(borders, "_range").withColumns(shifted)

    edges = placed(edges)
    more = edges.where("_piece <= _continued").groupBy("_number").agg(F.sum("Copies").alias("_more"))
    begun = edges.where("_piece = _pieces").groupBy(ID).agg(F.min("_first").alias("_begun"))
    following = edges.where("_piece = _continued + 1").select((F.col("_number") - 1).alias("_number"), ID, F.col("Valid_From").alias("_next"))
    versions = placed(pieces).where("_piece > _continued").join(F.broadcast(more), "_number", "left")
    versions = versions.join(F.broadcast(begun), ID, "left").join(F.broadcast(following), ["_number", ID], "left")
    dated = versions.select(
        ID,
        (F.col("_number") - F.least("_first", "_begun") + 1).cast("int").alias("Version"),
        "Valid_From",
        F.coalesce("Valid_To", "_next").alias("Valid_To"),
        (F.col("Copies") + F.coalesce("_more", F.lit(0))).alias("Copies"),
        *VALUES,
    )
    return classify(dated, rules)


def latest_submissions(raw: DataFrame) -> DataFrame:
    """One staged row per transaction id, the last one staged, and every row without an id.

    Of several staged last, the one with the smallest values is taken.
    """
    age = timestamp_ntz("9999-12-31 00:00:00") - F.col("Staged_At")
    last = raw.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.min(F.struct(age.alias("_age"), *VALUES, "Staged_At")).alias("_row"))
    return last.select(ID, *(f"_row.{column}" for column in [*VALUES, "Staged_At"])).unionByName(raw.where(F.col(ID).isNull()))


def merge_into_tiers(raw: DataFrame, base: DataFrame, target: str, run_time, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Replace stored sales by their last staged version, and add the new ones; returns both tiers.

    The tiers are those of the store at ``target``; a new store starts from ``base``
    (published layout). Both change together, once all rows are written. Rows
    without an id can't replace any, so those staged before the store's last run ended are
    not taken in again, and a merge can be repeated.
    """
    store = TierStore(raw.sparkSession, target)
    stored = store.read() if store.exists() else base
    merged_until = max((run.staged_until for run in store.runs() if run.staged_until), default=None)
    staged_until = raw.agg(F.max("Staged_At")).first()[0]
    entering = latest_submissions(raw)
    if merged_until:
        entering = entering.where(F.col(ID).isNotNull() | (F.col("Staged_At") > timestamp_ntz(merged_until)))
        staged_until = max(merged_until, staged_until or merged_until)
    numbered = number_tiers(audited_tiers(entering, rules), run_time, starts=checkpointed(next_ids(stored)))
    kept = stored.join(raw.select(ID).where(F.col(ID).isNotNull()).distinct(), ID, "left_anti")
    columns = PUBLISHED_TIERS.fieldNames()
    return store.write(kept.select(columns).unionByName(numbered.select(columns)), staged_until=staged_until)


_VALUES = ", ".join(VALUES)
_SMALLEST_FIRST = ", ".join(f"{column} NULLS FIRST" for column in VALUES)

TRANSACTION_HISTORY_SQL = f"""
WITH placed AS (
    SELECT *, row({_VALUES}) AS now, lag(row({_VALUES})) OVER staged AS before, row_number() OVER staged AS place
    FROM raw_sales WHERE Transaction_ID IS NOT NULL
    WINDOW staged AS (PARTITION BY Transaction_ID ORDER BY Staged_At, {_SMALLEST_FIRST})),
numbered AS (
    SELECT *, count(*) FILTER (WHERE place = 1 OR now IS DISTINCT FROM before)
              OVER (PARTITION BY Transaction_ID ORDER BY place) AS version
    FROM placed),
versions AS (
    SELECT Transaction_ID, version, min(Staged_At) AS since, count(*) AS copies, {_VALUES}
    FROM numbered GROUP BY Transaction_ID, version, {_VALUES})
SELECT Transaction_ID, CAST(version AS INTEGER) AS Version, since AS Valid_From,
       lead(since) OVER (PARTITION BY Transaction_ID ORDER BY version) AS Valid_To,
       copies AS Copies, {_VALUES}, {VERDICT_SQL} AS Rejection_Reason
FROM versions
"""

# The merged tiers without ids and processing times, which differ from run to run.
MERGED_SALES_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY Staged_At DESC, {_SMALLEST_FIRST}) AS place
    FROM raw_sales),
entering AS (
    SELECT Transaction_ID, {_VALUES}, {VERDICT_SQL} AS reason FROM placed WHERE place = 1 OR Transaction_ID IS NULL),
stored AS (
    SELECT 'clean' AS tier, Transaction_ID, {_VALUES}, NULL AS reason FROM clean_sales
    UNION ALL SELECT 'quarantine', Transaction_ID, {_VALUES}, Rejection_Reason FROM quarantine_sales)
SELECT CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantine' END AS Tier, * FROM entering
UNION ALL
SELECT * FROM stored
WHERE Transaction_ID IS NULL OR Transaction_ID NOT IN (SELECT Transaction_ID FROM raw_sales WHERE Transaction_ID IS NOT NULL)
"""
