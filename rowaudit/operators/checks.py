"""Checks on staging rows and on the stored tiers.

Single rules applied alone, width checks, missing-value counts, repeated
transactions, rule overlap and re-audits of published tiers. Each is one
scan and at most one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.functions.rules import Rule, first_failure, sales_rules
from rowaudit.operators.audit import REASON
from rowaudit.sources.schemas import SALES_COLUMNS, TEXT_WIDTHS


class WidthExceeded(ValueError):
    """A value is longer than its column's declared width."""


def failing(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows that fail ``rule`` applied alone, each as often as it occurs."""
    return df.where(rule.fails)


def rule_named(label: str, rules: Sequence[Rule] | None = None) -> Rule:
    for rule in rules or sales_rules():
        if rule.label == label:
            return rule
    raise KeyError(label)


# Name of the flag column reporting each over-long text column.
WIDTH_FLAGS = {"Product_Name": "Product_Too_Long", "Customer_Email": "Email_Too_Long"}


def width_violations(
    df: DataFrame, widths: dict[str, int] | None = None, flag_names: dict[str, str] | None = None
) -> DataFrame:
    """Rows with a text value longer than its declared width, flagged per column.

    Length counts characters of the stored value, spaces included; null is
    never too long.
    """
    widths = widths or TEXT_WIDTHS
    flag_names = flag_names or WIDTH_FLAGS
    flags = {
        flag_names.get(col, f"{col}_Too_Long"): F.coalesce(F.length(F.col(col)) > F.lit(w), F.lit(False))
        for col, w in widths.items()
    }
    out = df.select(*df.columns, *[c.alias(n) for n, c in flags.items()])
    any_flag = None
    for n in flags:
        any_flag = F.col(n) if any_flag is None else any_flag | F.col(n)
    return out.where(any_flag)


def conform(df: DataFrame, schema, widths: dict[str, int] | None = None) -> DataFrame:
    """Cast to ``schema``; raise :class:`WidthExceeded` if any value is longer than its declared width.

    All rows are checked before anything is returned, so the error does not
    depend on which rows or columns are used. Values are never shortened.
    """
    widths = widths or TEXT_WIDTHS
    long = df.agg(*[F.count_if(F.length(c) > w).alias(c) for c, w in widths.items()]).first().asDict()
    problems = [f"{column} longer than {widths[column]} characters in {n} rows" for column, n in long.items() if n]
    if problems:
        raise WidthExceeded("; ".join(problems))
    return df.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields])


def route_by_width(df: DataFrame, schema) -> DataFrame:
    """Rows cast to ``schema`` with an ``Output``: 'rejected' if a text is over its declared width, else 'conformed'."""
    flags = {WIDTH_FLAGS[c]: F.coalesce(F.length(c) > w, F.lit(False)) for c, w in TEXT_WIDTHS.items()}
    any_flag = reduce(lambda a, b: a | b, flags.values())
    return df.select(
        F.when(any_flag, "rejected").otherwise("conformed").alias("Output"),
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields],
        *[flag.alias(name) for name, flag in flags.items()],
    )


def missing_by_column(df: DataFrame, columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Per column: rows where it is null, and rows where it is exactly ''.

    One aggregate over the table, then six rows.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        empty = F.count_if(F.col(c) == F.lit("")) if c in text_cols else F.lit(0).cast("long")
        aggs.append(empty.alias(f"{c}__empty"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("Column_Name"),
                F.col(f"{c}__null").alias("Null_Rows"),
                F.col(f"{c}__empty").cast("long").alias("Empty_Rows"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids staged more than once, and whether the copies agree.

    Distinct_Versions counts distinct combinations of the other five sales
    columns (nulls equal). Rows are grouped by id and version first, so that
    copies combine before they are shuffled, and then by id.
    """
    version = F.struct(*[c for c in SALES_COLUMNS if c != "Transaction_ID"]).alias("_version")
    per_version = raw.where("Transaction_ID is not null").groupBy("Transaction_ID", version).agg(
        F.count(F.lit(1)).alias("_n"), F.min("Staged_At").alias("_first"), F.max("Staged_At").alias("_last")
    )
    per_id = per_version.groupBy("Transaction_ID").agg(
        F.sum("_n").alias("Copies"),
        F.count(F.lit(1)).alias("Distinct_Versions"),
        F.min("_first").alias("First_Staged_At"),
        F.max("_last").alias("Last_Staged_At"),
    )
    return per_id.where("Copies > 1")


def tier_multiset_check(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Six-column rows whose copies in staging differ from copies in the tiers.

    One aggregate over the union of the three tables keyed by all six sales
    columns (nulls equal); partial aggregation folds repeated rows early.
    """
    r = raw.select(*SALES_COLUMNS, F.lit(1).alias("_raw"))
    t = clean.select(*SALES_COLUMNS, F.lit(0).alias("_raw")).unionByName(
        quarantine.select(*SALES_COLUMNS, F.lit(0).alias("_raw"))
    )
    return (
        r.unionByName(t)
        .groupBy(*SALES_COLUMNS)
        .agg(
            F.count_if(F.col("_raw") == 1).alias("Raw_Copies"),
            F.count_if(F.col("_raw") == 0).alias("Tier_Copies"),
        )
        .where(F.col("Raw_Copies") != F.col("Tier_Copies"))
    )


def rule_failure_matrix(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per rule: rows failing it alone, rows it labels first, rows failing another too."""
    rules = list(rules or sales_rules())
    flags = raw.select(*[rule.fails.alias(f"_f{i}") for i, rule in enumerate(rules)])
    aggs = []
    for i in range(len(rules)):
        others = [F.col(f"_f{j}") for j in range(len(rules)) if j != i]
        any_other = reduce(or_, others, F.lit(False))
        earlier = reduce(or_, others[:i], F.lit(False))
        aggs += [
            F.count_if(F.col(f"_f{i}")).alias(f"alone{i}"),
            F.count_if(F.col(f"_f{i}") & ~earlier).alias(f"assigned{i}"),
            F.count_if(F.col(f"_f{i}") & any_other).alias(f"also{i}"),
        ]
    wide = flags.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rule.label).alias("Rejection_Reason"),
                F.lit(i + 1).alias("Rule_Order"),
                F.col(f"alone{i}").alias("Failing_Alone"),
                F.col(f"assigned{i}").alias("Assigned"),
                F.col(f"also{i}").alias("Also_Failing_Other"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return wide.select(F.inline(rows))


def rule_combination_counts(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows per exact set of failing rules (labels in rule order); passing rows omitted."""
    rules = list(rules or sales_rules())
    labels = F.filter(
        F.array(*[F.when(r.fails, F.lit(r.label)) for r in rules]), lambda x: x.isNotNull()
    )
    return (
        raw.select(labels.alias("Failed_Rules"))
        .where(F.size("Failed_Rules") > 0)
        .groupBy("Failed_Rules")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select("Failed_Rules", "Rows", F.element_at("Failed_Rules", 1).alias("Assigned_Reason"))
    )


def run_counts(classified: DataFrame, reason: str = REASON) -> DataFrame:
    """Rows extracted, passed and quarantined by an audit, in one aggregate."""
    return classified.agg(
        F.count(F.lit(1)).alias("Rows_Extracted"),
        F.count_if(F.col(reason).isNull()).alias("Rows_Clean"),
        F.count_if(F.col(reason).isNotNull()).alias("Rows_Quarantined"),
    )


def reaudit_clean_tier(clean: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Clean-tier rows that fail a rule today, with the label they would get."""
    verdict = first_failure(list(rules or sales_rules()))
    return (
        clean.select("Clean_ID", "Transaction_ID", verdict.alias("Current_Reason"))
        .where(F.col("Current_Reason").isNotNull())
    )


def reaudit_quarantine(quarantine: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Quarantined rows whose verdict today differs from the stored reason."""
    verdict = first_failure(list(rules or sales_rules()))
    return (
        quarantine.select(
            "Quarantine_ID",
            "Transaction_ID",
            F.col(REASON).alias("Stored_Reason"),
            verdict.alias("Current_Reason"),
        )
        .where(~F.col("Stored_Reason").eqNullSafe(F.col("Current_Reason")))
    )


def reason_drift(quarantine: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per stored reason: rows that still fail the same way, fail another rule
    first, or pass every rule now (after steward edits or rule changes)."""
    verdict = first_failure(list(rules or sales_rules()))
    v = quarantine.select(REASON, verdict.alias("_now"))
    return (
        v.groupBy(REASON)
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_if(F.col("_now") == F.col(REASON)).alias("Still_Same"),
            F.count_if(F.col("_now").isNotNull() & ~F.col("_now").eqNullSafe(F.col(REASON))).alias("Now_Other"),
            F.count_if(F.col("_now").isNull()).alias("Now_Passing"),
        )
        .orderBy(F.desc("Rows"), F.asc_nulls_first(REASON))
    )


def _tier_rows(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    c = clean.select(F.lit("clean").alias("Tier"), *SALES_COLUMNS, F.col("Clean_ID").alias("_id"))
    q = quarantine.select(F.lit("quarantine").alias("Tier"), *SALES_COLUMNS, F.col("Quarantine_ID").alias("_id"))
    return c.unionByName(q)


def repeated_tier_rows(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Six-column sales rows stored more than once within a tier (nulls equal), with their id range."""
    return (
        _tier_rows(clean, quarantine)
        .groupBy("Tier", *SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"), F.min("_id").alias("First_Row_ID"), F.max("_id").alias("Last_Row_ID"))
        .where(F.col("Copies") > 1)
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over views raw_sales, clean_sales and quarantine_sales that
# state what the checks above return; the test suite compares against them.

_EMAIL_RE = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?\z"
_MISSING = (
    "(Transaction_ID IS NULL OR Product_Name IS NULL OR Quantity IS NULL OR Unit_Price IS NULL "
    "OR Customer_Email IS NULL OR Transaction_Date IS NULL OR Product_Name = '')"
)
_BAD_QTY = "coalesce(Quantity <= 0, FALSE)"
_BAD_PRICE = "coalesce(Unit_Price < 0, FALSE)"
_BAD_EMAIL = f"NOT coalesce(regexp_matches(Customer_Email, '{_EMAIL_RE}'), FALSE)"
VERDICT_SQL = (
    f"CASE WHEN {_MISSING} THEN 'Missing/Null Values' WHEN {_BAD_QTY} THEN 'Invalid Quantity' "
    f"WHEN {_BAD_PRICE} THEN 'Invalid Price' WHEN {_BAD_EMAIL} THEN 'Malformed Email' END"
)

RULE_COMPLETENESS_SQL = f"SELECT * FROM raw_sales WHERE {_MISSING}"
RULE_QUANTITY_SQL = f"SELECT * FROM raw_sales WHERE {_BAD_QTY}"
RULE_PRICE_SQL = f"SELECT * FROM raw_sales WHERE {_BAD_PRICE}"
RULE_EMAIL_SQL = f"SELECT * FROM raw_sales WHERE {_BAD_EMAIL}"

CLASSIFY_FIRST_FAILURE_SQL = f"SELECT *, {VERDICT_SQL} AS Rejection_Reason FROM raw_sales"

SPLIT_CLEAN_QUARANTINE_SQL = f"""
SELECT CASE WHEN v IS NULL THEN 'clean' ELSE 'quarantine' END AS Tier,
       Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date, Staged_At,
       v AS Rejection_Reason
FROM (SELECT *, {VERDICT_SQL} AS v FROM raw_sales)
"""

RUN_COUNTS_SQL = f"""
SELECT count(*) AS Rows_Extracted, count(*) FILTER (WHERE v IS NULL) AS Rows_Clean,
       count(*) FILTER (WHERE v IS NOT NULL) AS Rows_Quarantined
FROM (SELECT {VERDICT_SQL} AS v FROM raw_sales)
"""

WIDTH_VIOLATIONS_SQL = """
SELECT *, coalesce(length(Product_Name) > 100, FALSE) AS Product_Too_Long,
       coalesce(length(Customer_Email) > 150, FALSE) AS Email_Too_Long
FROM raw_sales WHERE length(Product_Name) > 100 OR length(Customer_Email) > 150
"""

MISSING_BY_COLUMN_SQL = """
SELECT 'Transaction_ID' AS Column_Name, count(*) FILTER (WHERE Transaction_ID IS NULL) AS Null_Rows,
       CAST(0 AS BIGINT) AS Empty_Rows FROM raw_sales
UNION ALL SELECT 'Product_Name', count(*) FILTER (WHERE Product_Name IS NULL),
       count(*) FILTER (WHERE Product_Name = '') FROM raw_sales
UNION ALL SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL), 0 FROM raw_sales
UNION ALL SELECT 'Unit_Price', count(*) FILTER (WHERE Unit_Price IS NULL), 0 FROM raw_sales
UNION ALL SELECT 'Customer_Email', count(*) FILTER (WHERE Customer_Email IS NULL),
       count(*) FILTER (WHERE Customer_Email = '') FROM raw_sales
UNION ALL SELECT 'Transaction_Date', count(*) FILTER (WHERE Transaction_Date IS NULL), 0 FROM raw_sales
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT Transaction_ID, count(*) AS Copies,
       count(DISTINCT (Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date)) AS Distinct_Versions,
       min(Staged_At) AS First_Staged_At, max(Staged_At) AS Last_Staged_At
FROM raw_sales WHERE Transaction_ID IS NOT NULL
GROUP BY Transaction_ID HAVING count(*) > 1
"""

TIER_MULTISET_CHECK_SQL = """
WITH u AS (
  SELECT Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date, 1 AS r FROM raw_sales
  UNION ALL SELECT Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date, 0 FROM clean_sales
  UNION ALL SELECT Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date, 0
  FROM quarantine_sales)
SELECT Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date,
       count(*) FILTER (WHERE r = 1) AS Raw_Copies, count(*) FILTER (WHERE r = 0) AS Tier_Copies
FROM u GROUP BY ALL HAVING count(*) FILTER (WHERE r = 1) <> count(*) FILTER (WHERE r = 0)
"""

RULE_FAILURE_MATRIX_SQL = f"""
WITH f AS (SELECT {_MISSING} AS f1, {_BAD_QTY} AS f2, {_BAD_PRICE} AS f3, {_BAD_EMAIL} AS f4,
                  {VERDICT_SQL} AS v FROM raw_sales)
SELECT 'Missing/Null Values' AS Rejection_Reason, 1 AS Rule_Order, count(*) FILTER (WHERE f1) AS Failing_Alone,
       count(*) FILTER (WHERE v = 'Missing/Null Values') AS Assigned,
       count(*) FILTER (WHERE f1 AND (f2 OR f3 OR f4)) AS Also_Failing_Other FROM f
UNION ALL SELECT 'Invalid Quantity', 2, count(*) FILTER (WHERE f2), count(*) FILTER (WHERE v = 'Invalid Quantity'),
       count(*) FILTER (WHERE f2 AND (f1 OR f3 OR f4)) FROM f
UNION ALL SELECT 'Invalid Price', 3, count(*) FILTER (WHERE f3), count(*) FILTER (WHERE v = 'Invalid Price'),
       count(*) FILTER (WHERE f3 AND (f1 OR f2 OR f4)) FROM f
UNION ALL SELECT 'Malformed Email', 4, count(*) FILTER (WHERE f4), count(*) FILTER (WHERE v = 'Malformed Email'),
       count(*) FILTER (WHERE f4 AND (f1 OR f2 OR f3)) FROM f
"""

RULE_COMBINATION_COUNTS_SQL = f"""
WITH f AS (
  SELECT list_filter([CASE WHEN {_MISSING} THEN 'Missing/Null Values' END,
                      CASE WHEN {_BAD_QTY} THEN 'Invalid Quantity' END,
                      CASE WHEN {_BAD_PRICE} THEN 'Invalid Price' END,
                      CASE WHEN {_BAD_EMAIL} THEN 'Malformed Email' END], lambda x: x IS NOT NULL) AS s
  FROM raw_sales)
SELECT s AS Failed_Rules, count(*) AS Rows, s[1] AS Assigned_Reason FROM f WHERE len(s) > 0 GROUP BY s
"""

REAUDIT_CLEAN_TIER_SQL = f"""
SELECT Clean_ID, Transaction_ID, v AS Current_Reason
FROM (SELECT Clean_ID, Transaction_ID, {VERDICT_SQL} AS v FROM clean_sales) WHERE v IS NOT NULL
"""

REAUDIT_QUARANTINE_SQL = f"""
SELECT Quarantine_ID, Transaction_ID, Rejection_Reason AS Stored_Reason, v AS Current_Reason
FROM (SELECT Quarantine_ID, Transaction_ID, Rejection_Reason, {VERDICT_SQL} AS v FROM quarantine_sales)
WHERE Rejection_Reason IS DISTINCT FROM v
"""

REASON_DRIFT_SQL = f"""
SELECT Rejection_Reason, count(*) AS Rows, count(*) FILTER (WHERE v = Rejection_Reason) AS Still_Same,
       count(*) FILTER (WHERE v IS NOT NULL AND v IS DISTINCT FROM Rejection_Reason) AS Now_Other,
       count(*) FILTER (WHERE v IS NULL) AS Now_Passing
FROM (SELECT Rejection_Reason, {VERDICT_SQL} AS v FROM quarantine_sales) GROUP BY 1
"""

REPEATED_TIER_ROWS_SQL = """
WITH u AS (
  SELECT 'clean' AS Tier, Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date,
         Clean_ID AS id FROM clean_sales
  UNION ALL
  SELECT 'quarantine', Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date,
         Quarantine_ID FROM quarantine_sales)
SELECT Tier, Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email, Transaction_Date,
       count(*) AS Copies, min(id) AS First_Row_ID, max(id) AS Last_Row_ID
FROM u GROUP BY ALL HAVING count(*) > 1
"""
