"""Reports over the staging table and the published tiers.

Each function takes the tiers it needs as DataFrames and returns a small
result. Aggregations run as partial then final hash aggregates, so a hot key
(one bulk buyer, one popular product) is combined on the map side before any
shuffle. Top-k reports compile to ``TakeOrderedAndProject``: no full sort.
Ties at a top-k boundary are broken by ascending keys so results repeat.

The ``*_SQL`` constants state what each report returns as DuckDB SQL over
views named ``raw_sales``, ``clean_sales`` and ``quarantine_sales``; the test
suite compares the Spark result with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.functions.measures import (
    abs_sale_value,
    email_domain,
    hour_boundaries,
    money,
    percent,
    sale_value,
)
from rowaudit.functions.rules import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
    Rule,
    rule_order,
    sales_rules,
)

REASON = "Rejection_Reason"


def _tagged_counts(**frames: DataFrame) -> DataFrame:
    """One row counting each frame's rows, from a single scan of each.

    Only a constant tag is projected, so Parquet reads no column data.
    """
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("_t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("_t") == F.lit(n)).alias(n) for n in frames])


# ---------------------------------------------------------------- volumes


def volume_reconciliation(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Row counts of staging and both tiers, each counted from its own table."""
    return _tagged_counts(Raw_Ingested=raw, Gold_Clean=clean, DeadLetter_Quarantine=quarantine)


VOLUME_RECONCILIATION_SQL = """
SELECT (SELECT count(*) FROM raw_sales) AS Raw_Ingested,
       (SELECT count(*) FROM clean_sales) AS Gold_Clean,
       (SELECT count(*) FROM quarantine_sales) AS DeadLetter_Quarantine
"""


def health_score(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Tier counts and the clean share as a two-place percentage (null if empty)."""
    counts = _tagged_counts(Total_Clean=clean, Total_Quarantine=quarantine)
    total = F.col("Total_Clean") + F.col("Total_Quarantine")
    return counts.select(
        "Total_Clean",
        "Total_Quarantine",
        total.alias("Total_Processed"),
        percent(F.col("Total_Clean"), total).alias("Health_Score_Percentage"),
    )


def _pct_sql(part: str, whole: str) -> str:
    return (
        f"CASE WHEN ({whole}) > 0 THEN CAST((({part}) * 20000 + ({whole})) // (2 * ({whole})) "
        f"* 0.01 AS DECIMAL(5,2)) END"
    )


HEALTH_SCORE_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM clean_sales) AS cl, (SELECT count(*) FROM quarantine_sales) AS qu)
SELECT cl AS Total_Clean, qu AS Total_Quarantine, cl + qu AS Total_Processed,
       {_pct_sql('cl', 'cl + qu')} AS Health_Score_Percentage
FROM c
"""


# Status thresholds of the dashboard, in percent of rows that are clean.
OPTIMAL_AT = 90
DEGRADED_AT = 70


def status(clean_rows, total_rows):
    """OPTIMAL at >= 90 %, DEGRADED at >= 70 %, else CRITICAL (also when empty).

    Compared in integers on the unrounded share.
    """
    ok = total_rows > 0
    return (
        F.when(ok & (clean_rows * 100 >= total_rows * OPTIMAL_AT), F.lit("OPTIMAL"))
        .when(ok & (clean_rows * 100 >= total_rows * DEGRADED_AT), F.lit("DEGRADED"))
        .otherwise(F.lit("CRITICAL"))
    )


def health_summary(clean: DataFrame, quarantine: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The dashboard's health row: counts, unrounded score, loss, rule count, status.

    The score is 0, not null, when both tiers are empty.
    """
    active = len(rules) if rules is not None else len(sales_rules())
    counts = _tagged_counts(Total_Clean=clean, Total_Quarantine=quarantine)
    c, q = F.col("Total_Clean"), F.col("Total_Quarantine")
    total = c + q
    score = F.when(total > 0, (c * 100).cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    return counts.select(
        total.alias("Total_Processed"),
        c.alias("Total_Clean"),
        q.alias("Total_Quarantine"),
        score.alias("Health_Score"),
        (F.lit(100.0) - score).alias("Loss_Percentage"),
        F.lit(active).cast("int").alias("Active_Rules"),
        status(c, total).alias("System_Status"),
    )


HEALTH_SUMMARY_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM clean_sales) AS cl, (SELECT count(*) FROM quarantine_sales) AS qu),
s AS (SELECT cl, qu, cl + qu AS t,
             CASE WHEN cl + qu > 0 THEN CAST(cl * 100 AS DOUBLE) / CAST(cl + qu AS DOUBLE) ELSE 0.0 END AS score
      FROM c)
SELECT t AS Total_Processed, cl AS Total_Clean, qu AS Total_Quarantine,
       score AS Health_Score, 100.0 - score AS Loss_Percentage, CAST(4 AS INTEGER) AS Active_Rules,
       CASE WHEN t > 0 AND cl * 100 >= t * 90 THEN 'OPTIMAL'
            WHEN t > 0 AND cl * 100 >= t * 70 THEN 'DEGRADED' ELSE 'CRITICAL' END AS System_Status
FROM s
"""


# ---------------------------------------------------------------- reasons


def rejection_breakdown(quarantine: DataFrame) -> DataFrame:
    """Rows per stored reason and each reason's share of all quarantined rows.

    The share's denominator is a window over the aggregated rows (one per
    distinct reason), not over the table.
    """
    counts = quarantine.groupBy(REASON).agg(F.count(F.lit(1)).alias("Anomaly_Count"))
    total = F.sum("Anomaly_Count").over(Window.partitionBy())
    return counts.select(
        REASON, "Anomaly_Count", percent(F.col("Anomaly_Count"), total).alias("Percentage_Of_Errors")
    ).orderBy(F.desc("Anomaly_Count"), F.asc_nulls_first(REASON))


REJECTION_BREAKDOWN_SQL = f"""
SELECT Rejection_Reason, count(*) AS Anomaly_Count,
       {_pct_sql('count(*)', '(SELECT count(*) FROM quarantine_sales)')} AS Percentage_Of_Errors
FROM quarantine_sales GROUP BY Rejection_Reason
"""


def reason_frequencies(quarantine: DataFrame) -> DataFrame:
    """How often each stored reason occurs, most frequent first."""
    return (
        quarantine.groupBy(F.col(REASON).alias("Reason"))
        .agg(F.count(F.lit(1)).alias("Frequency"))
        .orderBy(F.desc("Frequency"), F.asc_nulls_first("Reason"))
    )


REASON_FREQUENCIES_SQL = """
SELECT Rejection_Reason AS Reason, count(*) AS Frequency FROM quarantine_sales GROUP BY 1
"""


def blocked_revenue_by_reason(quarantine: DataFrame) -> DataFrame:
    """Blocked rows and blocked value (absolute, per row) per stored reason."""
    return (
        quarantine.groupBy(REASON)
        .agg(F.count(F.lit(1)).alias("Blocked_Rows"), money(F.sum(abs_sale_value())).alias("Blocked_Value"))
        .orderBy(F.desc("Blocked_Rows"), F.asc_nulls_first(REASON))
    )


BLOCKED_REVENUE_BY_REASON_SQL = """
SELECT Rejection_Reason, count(*) AS Blocked_Rows,
       CAST(sum(abs(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price)) AS DECIMAL(18,2)) AS Blocked_Value
FROM quarantine_sales GROUP BY 1
"""


def recoverable_revenue(quarantine: DataFrame, label: str = MALFORMED_EMAIL) -> DataFrame:
    """Count and absolute value of rows rejected for ``label``; no row if none."""
    return (
        quarantine.where(F.col(REASON) == F.lit(label))
        .groupBy(REASON)
        .agg(
            F.count(F.lit(1)).alias("Blocked_Transactions"),
            money(F.sum(abs_sale_value())).alias("Recoverable_Revenue"),
        )
    )


RECOVERABLE_REVENUE_SQL = """
SELECT Rejection_Reason, count(*) AS Blocked_Transactions,
       CAST(sum(abs(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price)) AS DECIMAL(18,2)) AS Recoverable_Revenue
FROM quarantine_sales WHERE Rejection_Reason = 'Malformed Email' GROUP BY 1
"""


# ---------------------------------------------------------------- revenue


GOLD_TIER_LABEL = "Gold Data (Validated Revenue)"
BLOCKED_TIER_LABEL = "Quarantine Data (Blocked Revenue)"


def revenue_by_tier(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Always two rows: validated revenue, then blocked (absolute) revenue.

    Two global aggregates, so an empty tier still yields its row (null).
    """
    gold = clean.agg(money(F.sum(sale_value())).alias("Total_Financial_Value")).select(
        F.lit(GOLD_TIER_LABEL).alias("Data_Tier"), "Total_Financial_Value"
    )
    blocked = quarantine.agg(money(F.sum(abs_sale_value())).alias("Total_Financial_Value")).select(
        F.lit(BLOCKED_TIER_LABEL).alias("Data_Tier"), "Total_Financial_Value"
    )
    return gold.unionByName(blocked)


REVENUE_BY_TIER_SQL = """
SELECT 'Gold Data (Validated Revenue)' AS Data_Tier,
       CAST(sum(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price) AS DECIMAL(18,2)) AS Total_Financial_Value
FROM clean_sales
UNION ALL
SELECT 'Quarantine Data (Blocked Revenue)',
       CAST(sum(abs(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price)) AS DECIMAL(18,2))
FROM quarantine_sales
"""


def folded(key):
    """Grouping key that ignores letter case and trailing spaces (null stays null)."""
    return F.lower(F.rtrim(key))


def top_products(clean: DataFrame, n: int = 5, fold: bool = False) -> DataFrame:
    """The ``n`` products with the highest revenue, with units sold.

    Names are compared exactly; null is one group. ``fold`` groups as
    :func:`top_products_folded` does.
    """
    if fold:
        return top_products_folded(clean, n)
    return (
        clean.groupBy("Product_Name")
        .agg(
            F.sum("Quantity").cast("long").alias("Total_Units_Sold"),
            money(F.sum(sale_value())).alias("Gross_Revenue"),
        )
        .orderBy(F.desc_nulls_last("Gross_Revenue"), F.asc_nulls_first("Product_Name"))
        .limit(n)
    )


TOP_PRODUCTS_SQL = """
SELECT Product_Name, CAST(sum(Quantity) AS BIGINT) AS Total_Units_Sold,
       CAST(sum(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price) AS DECIMAL(18,2)) AS Gross_Revenue
FROM clean_sales GROUP BY 1
ORDER BY Gross_Revenue DESC NULLS LAST, Product_Name ASC NULLS FIRST LIMIT 5
"""


def top_products_folded(clean: DataFrame, n: int = 5) -> DataFrame:
    """As :func:`top_products`, but names equal after dropping trailing spaces
    and lower-casing form one group, shown by its smallest original name.

    Rows are first summed per exact name (a hash aggregate); only those few
    per-name rows are then folded, where the string ``min`` needs a sort.
    """
    exact = clean.groupBy("Product_Name").agg(
        F.sum("Quantity").alias("_units"), F.sum(sale_value()).alias("_value")
    )
    return (
        exact.groupBy(folded(F.col("Product_Name")).alias("_key"))
        .agg(
            F.min("Product_Name").alias("Product_Name"),
            F.sum("_units").cast("long").alias("Total_Units_Sold"),
            money(F.sum("_value")).alias("Gross_Revenue"),
        )
        .orderBy(F.desc_nulls_last("Gross_Revenue"), F.asc_nulls_first("_key"))
        .limit(n)
        .select("Product_Name", "Total_Units_Sold", "Gross_Revenue")
    )


def product_revenue_at_risk(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per exact product name: rows and revenue in each tier, side by side.

    One aggregate over the union of both tiers; no join.
    """
    c = clean.select("Product_Name", F.lit(True).alias("_clean"), sale_value().alias("_v"))
    q = quarantine.select("Product_Name", F.lit(False).alias("_clean"), abs_sale_value().alias("_v"))
    return (
        c.unionByName(q)
        .groupBy("Product_Name")
        .agg(
            F.count_if(F.col("_clean")).alias("Clean_Rows"),
            F.count_if(~F.col("_clean")).alias("Quarantined_Rows"),
            money(F.sum(F.when(F.col("_clean"), F.col("_v")))).alias("Validated_Revenue"),
            money(F.sum(F.when(~F.col("_clean"), F.col("_v")))).alias("Blocked_Revenue"),
        )
    )


PRODUCT_REVENUE_AT_RISK_SQL = """
WITH u AS (
  SELECT Product_Name, TRUE AS c, CAST(Quantity AS DECIMAL(38,2)) * Unit_Price AS v FROM clean_sales
  UNION ALL
  SELECT Product_Name, FALSE, abs(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price) FROM quarantine_sales)
SELECT Product_Name, count(*) FILTER (WHERE c) AS Clean_Rows, count(*) FILTER (WHERE NOT c) AS Quarantined_Rows,
       CAST(sum(v) FILTER (WHERE c) AS DECIMAL(18,2)) AS Validated_Revenue,
       CAST(sum(v) FILTER (WHERE NOT c) AS DECIMAL(18,2)) AS Blocked_Revenue
FROM u GROUP BY Product_Name
"""


def top_email_domains(clean: DataFrame, n: int = 5, fold: bool = False) -> DataFrame:
    """The ``n`` domains with the most clean rows (rows, not distinct buyers).

    With ``fold``, domains differing only in letter case or trailing spaces
    count together, shown by their smallest original spelling.
    """
    counts = clean.groupBy(email_domain(F.col("Customer_Email")).alias("Email_Domain")).agg(
        F.count(F.lit(1)).alias("Customer_Count"), F.sum(sale_value()).alias("_value")
    )
    if fold:
        counts = counts.groupBy(folded(F.col("Email_Domain")).alias("_key")).agg(
            F.min("Email_Domain").alias("Email_Domain"),
            F.sum("Customer_Count").alias("Customer_Count"),
            F.sum("_value").alias("_value"),
        )
    return (
        counts.select("Email_Domain", "Customer_Count", money(F.col("_value")).alias("Total_Revenue_By_Domain"))
        .orderBy(F.desc("Customer_Count"), F.asc_nulls_first("Email_Domain"))
        .limit(n)
    )


_DOMAIN_SQL = (
    "right(Customer_Email, CAST(length(rtrim(Customer_Email, ' ')) - strpos(Customer_Email, '@') AS BIGINT))"
)

TOP_EMAIL_DOMAINS_SQL = f"""
SELECT CASE WHEN length(rtrim(Customer_Email, ' ')) - strpos(Customer_Email, '@') <= 0
            AND Customer_Email IS NOT NULL THEN '' ELSE {_DOMAIN_SQL} END AS Email_Domain,
       count(*) AS Customer_Count,
       CAST(sum(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price) AS DECIMAL(18,2)) AS Total_Revenue_By_Domain
FROM clean_sales GROUP BY 1
ORDER BY Customer_Count DESC, Email_Domain ASC NULLS FIRST LIMIT 5
"""


# ---------------------------------------------------------------- samples


def malformed_email_sample(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently processed rows rejected for a malformed e-mail."""
    return (
        quarantine.where(F.col(REASON) == F.lit(MALFORMED_EMAIL))
        .orderBy(F.desc("Processed_At"), F.asc_nulls_first("Transaction_ID"), F.asc_nulls_first("Customer_Email"))
        .select("Transaction_ID", "Customer_Email", "Processed_At")
        .limit(n)
    )


def boundary_violations(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """``n`` quantity or price rejections with the lowest price, then quantity."""
    return (
        quarantine.where(F.col(REASON).isin(INVALID_QUANTITY, INVALID_PRICE))
        .orderBy(
            F.asc_nulls_first("Unit_Price"),
            F.asc_nulls_first("Quantity"),
            F.asc_nulls_first("Transaction_ID"),
            F.asc_nulls_first("Product_Name"),
            F.asc_nulls_first(REASON),
        )
        .select("Transaction_ID", "Product_Name", "Quantity", "Unit_Price", REASON)
        .limit(n)
    )


def top_blocked_transactions(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` quarantined rows of largest absolute value; nulls rank last."""
    return (
        quarantine.select("Transaction_ID", "Product_Name", abs_sale_value().alias("Blocked_Value"), REASON)
        .orderBy(
            F.desc_nulls_last("Blocked_Value"),
            F.asc_nulls_first("Transaction_ID"),
            F.asc_nulls_first("Product_Name"),
            F.asc_nulls_first(REASON),
        )
        .limit(n)
    )


def missing_value_records(quarantine: DataFrame) -> DataFrame:
    """Every row rejected for missing values, newest transaction first.

    Unbounded, so it is a distributed range-partitioned sort. The other
    columns break ties, so that one date (or the null date) shared by many
    rows is split across range partitions instead of landing in one task.
    """
    return (
        quarantine.where(F.col(REASON) == F.lit(MISSING_VALUES))
        .select("Transaction_ID", "Transaction_Date", "Quantity", "Unit_Price", "Customer_Email")
        .orderBy(
            F.desc_nulls_last("Transaction_Date"),
            F.asc_nulls_first("Transaction_ID"),
            F.asc_nulls_first("Customer_Email"),
            F.asc_nulls_first("Quantity"),
            F.asc_nulls_first("Unit_Price"),
        )
    )


MISSING_VALUE_RECORDS_SQL = """
SELECT Transaction_ID, Transaction_Date, Quantity, Unit_Price, Customer_Email
FROM quarantine_sales WHERE Rejection_Reason = 'Missing/Null Values'
ORDER BY Transaction_Date DESC NULLS LAST
"""


# ---------------------------------------------------------------- time


def processing_latency(clean: DataFrame) -> DataFrame:
    """Mean (truncated toward zero), min and max hour-boundary latency."""
    h = hour_boundaries(F.col("Transaction_Date"), F.col("Processed_At"))
    agg = clean.select(h.alias("h")).agg(
        F.sum("h").alias("_s"), F.count("h").alias("_n"), F.min("h").alias("_lo"), F.max("h").alias("_hi")
    )
    return agg.select(
        F.when(F.col("_n") > 0, F.expr("_s div _n")).alias("Avg_Pipeline_Latency_Hours"),
        F.col("_lo").cast("long").alias("Min_Latency_Hours"),
        F.col("_hi").cast("long").alias("Max_Latency_Hours"),
    )


_HOURS_SQL = "date_diff('hour', Transaction_Date, Processed_At)"

PROCESSING_LATENCY_SQL = f"""
SELECT CAST(CASE WHEN count({_HOURS_SQL}) > 0 THEN
         CASE WHEN sum({_HOURS_SQL}) >= 0 THEN sum({_HOURS_SQL}) // count({_HOURS_SQL})
              ELSE -((-sum({_HOURS_SQL})) // count({_HOURS_SQL})) END END AS BIGINT) AS Avg_Pipeline_Latency_Hours,
       CAST(min({_HOURS_SQL}) AS BIGINT) AS Min_Latency_Hours,
       CAST(max({_HOURS_SQL}) AS BIGINT) AS Max_Latency_Hours
FROM clean_sales
"""


def daily_volume(clean: DataFrame) -> DataFrame:
    """Clean rows per processing date, newest first."""
    return (
        clean.groupBy(F.col("Processed_At").cast("date").alias("Processing_Date"))
        .agg(F.count(F.lit(1)).alias("Total_Records_Processed"))
        .orderBy(F.desc_nulls_last("Processing_Date"))
    )


DAILY_VOLUME_SQL = """
SELECT CAST(Processed_At AS DATE) AS Processing_Date, count(*) AS Total_Records_Processed
FROM clean_sales GROUP BY 1 ORDER BY 1 DESC
"""


def health_by_processing_day(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per processing date in either tier: rows of each tier and the health share."""
    c = clean.select(F.col("Processed_At").cast("date").alias("Processing_Date"), F.lit(True).alias("_clean"))
    q = quarantine.select(F.col("Processed_At").cast("date").alias("Processing_Date"), F.lit(False).alias("_clean"))
    counts = (
        c.unionByName(q)
        .groupBy("Processing_Date")
        .agg(F.count_if(F.col("_clean")).alias("Clean_Rows"), F.count_if(~F.col("_clean")).alias("Quarantined_Rows"))
    )
    return counts.select(
        "Processing_Date",
        "Clean_Rows",
        "Quarantined_Rows",
        percent(F.col("Clean_Rows"), F.col("Clean_Rows") + F.col("Quarantined_Rows")).alias("Health_Score_Percentage"),
    ).orderBy(F.desc_nulls_last("Processing_Date"))


HEALTH_BY_PROCESSING_DAY_SQL = f"""
WITH u AS (SELECT CAST(Processed_At AS DATE) AS d, TRUE AS c FROM clean_sales
           UNION ALL SELECT CAST(Processed_At AS DATE), FALSE FROM quarantine_sales),
g AS (SELECT d, count(*) FILTER (WHERE c) AS cl, count(*) FILTER (WHERE NOT c) AS qu FROM u GROUP BY d)
SELECT d AS Processing_Date, cl AS Clean_Rows, qu AS Quarantined_Rows,
       {_pct_sql('cl', 'cl + qu')} AS Health_Score_Percentage
FROM g
"""


def errors_by_weekday(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per transaction weekday (Sunday = 1), largest first."""
    return (
        quarantine.groupBy(F.dayofweek("Transaction_Date").alias("Day_Of_Week"))
        .agg(F.count(F.lit(1)).alias("Corrupted_Records_Count"))
        .orderBy(F.desc("Corrupted_Records_Count"), F.asc_nulls_first("Day_Of_Week"))
    )


ERRORS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(Transaction_Date) + 1 AS INTEGER) AS Day_Of_Week, count(*) AS Corrupted_Records_Count
FROM quarantine_sales GROUP BY 1
"""


def rejection_trend_by_day(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per transaction date and stored reason."""
    return (
        quarantine.groupBy(F.col("Transaction_Date").cast("date").alias("Transaction_Day"), REASON)
        .agg(F.count(F.lit(1)).alias("Rows"))
        .orderBy(F.asc_nulls_first("Transaction_Day"), F.asc_nulls_first(REASON))
    )


REJECTION_TREND_BY_DAY_SQL = """
SELECT CAST(Transaction_Date AS DATE) AS Transaction_Day, Rejection_Reason, count(*) AS Rows
FROM quarantine_sales GROUP BY 1, 2
"""


# ---------------------------------------------------------------- hotspots


def product_error_hotspots(quarantine: DataFrame, n: int = 5, fold: bool = False) -> DataFrame:
    """The ``n`` (product, reason) pairs with the most rows.

    A null product shows as 'NULL_PRODUCT', substituted after grouping, so a
    product literally named that stays a separate row. With ``fold``, names
    equal after dropping trailing spaces and lower-casing count together,
    shown by their smallest original name.
    """
    counts = quarantine.groupBy("Product_Name", REASON).agg(F.count(F.lit(1)).alias("Total_Errors"))
    if fold:
        counts = counts.groupBy(folded(F.col("Product_Name")).alias("_key"), REASON).agg(
            F.min("Product_Name").alias("Product_Name"), F.sum("Total_Errors").alias("Total_Errors")
        )
    return (
        counts.orderBy(F.desc("Total_Errors"), F.asc_nulls_first("Product_Name"), F.asc_nulls_first(REASON))
        .limit(n)
        .select(
            F.coalesce(F.col("Product_Name"), F.lit("NULL_PRODUCT")).alias("Product"),
            "Total_Errors",
            REASON,
        )
    )


PRODUCT_ERROR_HOTSPOTS_SQL = """
SELECT coalesce(Product_Name, 'NULL_PRODUCT') AS Product, n AS Total_Errors, Rejection_Reason
FROM (SELECT Product_Name, Rejection_Reason, count(*) AS n FROM quarantine_sales GROUP BY 1, 2
      ORDER BY n DESC, Product_Name ASC NULLS FIRST, Rejection_Reason ASC NULLS FIRST LIMIT 5)
"""


def customer_error_hotspots(quarantine: DataFrame, k: int = 10, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The ``k`` addresses with the most quarantined rows and their top reason.

    Counting by (address, reason) first collapses a hot address to at most
    one row per reason before the per-address step. Each of those rows gets
    one long key (its count, then its rule's priority), so the per-address
    step is a hash aggregate of sums and maxima. Ties between reasons go to
    the earlier rule. The winning label is attached for the ``k`` chosen
    addresses only, by broadcasting those ``k`` rows.
    """
    rules = list(rules or sales_rules())
    slots = len(rules) + 2
    per_reason = quarantine.groupBy("Customer_Email", REASON).agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_reason.withColumn(
        "_key", F.col("_n") * F.lit(slots) + (F.lit(slots - 1) - rule_order(F.col(REASON), rules))
    )
    top = (
        keyed.groupBy("Customer_Email")
        .agg(F.sum("_n").alias("Quarantined_Rows"), F.max("_key").alias("_key"))
        .orderBy(F.desc("Quarantined_Rows"), F.asc_nulls_first("Customer_Email"))
        .limit(k)
    )
    chosen = F.broadcast(top.select(F.col("Customer_Email").alias("_email"), "_key", "Quarantined_Rows"))
    labelled = keyed.join(
        chosen, keyed["Customer_Email"].eqNullSafe(chosen["_email"]) & (keyed["_key"] == chosen["_key"])
    )
    return (
        labelled.groupBy("Customer_Email", "Quarantined_Rows")
        .agg(F.min(REASON).alias("Top_Reason"))
        .orderBy(F.desc("Quarantined_Rows"), F.asc_nulls_first("Customer_Email"))
    )


CUSTOMER_ERROR_HOTSPOTS_SQL = """
WITH pr AS (SELECT Customer_Email, Rejection_Reason, count(*) AS n FROM quarantine_sales GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY Customer_Email) AS total,
         row_number() OVER (PARTITION BY Customer_Email ORDER BY n DESC,
           CASE Rejection_Reason WHEN 'Missing/Null Values' THEN 1 WHEN 'Invalid Quantity' THEN 2
                WHEN 'Invalid Price' THEN 3 WHEN 'Malformed Email' THEN 4 ELSE 5 END,
           Rejection_Reason DESC) AS rn
  FROM pr)
SELECT Customer_Email, CAST(total AS BIGINT) AS Quarantined_Rows, Rejection_Reason AS Top_Reason
FROM ranked WHERE rn = 1
ORDER BY Quarantined_Rows DESC, Customer_Email ASC NULLS FIRST LIMIT 10
"""


# ---------------------------------------------------------------- estimates


def approx_distinct_customers_by_domain(clean: DataFrame, lg_config_k: int = 14, salts: int = 256) -> DataFrame:
    """Per e-mail domain: estimated distinct addresses (HLL sketch), exact rows.

    A tree of mergeable sketches: each task sketches its rows per (domain,
    salt), where the salt is the input partition modulo ``salts``; the
    sketches of one (domain, salt) are unioned, then the ``salts`` unions of
    a domain. No single task merges every task's sketch of a large domain.
    ``lg_config_k`` 14 gives a relative standard error near 0.8 %.
    """
    partial = (
        clean.select(
            email_domain(F.col("Customer_Email")).alias("Email_Domain"),
            "Customer_Email",
            F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"),
        )
        .groupBy("Email_Domain", "_salt")
        .agg(F.hll_sketch_agg("Customer_Email", lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("_n"))
    )
    return partial.groupBy("Email_Domain").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("Approx_Customers"),
        F.sum("_n").cast("long").alias("Exact_Rows"),
    )


def latency_histogram(clean: DataFrame) -> DataFrame:
    """Rows per hour-boundary latency ``h`` over rows with both times.

    Its size is the number of distinct latencies, bounded by the time span
    of the data rather than by its row count.
    """
    h = hour_boundaries(F.col("Transaction_Date"), F.col("Processed_At"))
    return clean.select(h.alias("h")).where(F.col("h").isNotNull()).groupBy("h").agg(F.count(F.lit(1)).alias("n"))


def _rank(n, q: float):
    """floor(n x q) in integers, so no binary rounding of q can move the rank."""
    frac = Fraction(str(q)).limit_denominator(10**6)
    return F.call_function("div", n * F.lit(frac.numerator), F.lit(frac.denominator))


def approx_latency_quantiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """50th, 90th and 99th percentile hour latency, read from the latency histogram.

    The value at rank floor(q x N) (0-based) of the sorted latencies, so the
    answer is exact. The histogram is aggregated in parallel; only its rows,
    one per distinct latency, pass through the cumulative window.
    """
    cumulative = latency_histogram(clean).select(
        "h",
        F.sum("n").over(Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("n").over(Window.partitionBy()).alias("_N"),
    )
    names = ["P50_Hours", "P90_Hours", "P99_Hours"]
    return cumulative.agg(
        F.coalesce(F.max("_N"), F.lit(0)).cast("long").alias("N"),
        *[
            F.min(F.when(F.col("_cum") > _rank(F.col("_N"), q), F.col("h"))).cast("long").alias(name)
            for q, name in zip(quantiles, names)
        ],
    )


APPROX_LATENCY_QUANTILES_SQL = f"""
WITH hist AS (SELECT {_HOURS_SQL} AS h, count(*) AS n FROM clean_sales
              WHERE Transaction_Date IS NOT NULL AND Processed_At IS NOT NULL GROUP BY 1),
cum AS (SELECT h, sum(n) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               sum(n) OVER () AS total FROM hist)
SELECT CAST(coalesce(max(total), 0) AS BIGINT) AS N,
       CAST(min(h) FILTER (WHERE c > (total * 50) // 100) AS BIGINT) AS P50_Hours,
       CAST(min(h) FILTER (WHERE c > (total * 90) // 100) AS BIGINT) AS P90_Hours,
       CAST(min(h) FILTER (WHERE c > (total * 99) // 100) AS BIGINT) AS P99_Hours
FROM cum
"""


def sampled_health_estimate(clean: DataFrame, quarantine: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Health score estimated from a Bernoulli sample of both tiers.

    Each row is kept when a hash of (seed, tier, row id) falls below
    ``fraction``; the sample depends only on seed and data, not on how the
    tiers are partitioned, and filtering happens in the scan stage.
    """
    unit = F.lit(float(1 << 53))

    def keep(tier: str, id_col: str):
        bits = F.xxhash64(F.lit(seed), F.lit(tier), F.col(id_col)).bitwiseAND(F.lit((1 << 53) - 1))
        return bits.cast("double") / unit < F.lit(float(fraction))

    c = clean.where(keep("clean", "Clean_ID")).select(F.lit(True).alias("_clean"))
    q = quarantine.where(keep("quarantine", "Quarantine_ID")).select(F.lit(False).alias("_clean"))
    agg = c.unionByName(q).agg(F.count(F.lit(1)).alias("Sample_Rows"), F.count_if(F.col("_clean")).alias("Sample_Clean"))
    return agg.select(
        "Sample_Rows",
        "Sample_Clean",
        F.when(F.col("Sample_Rows") > 0, (F.col("Sample_Clean") * 100).cast("double") / F.col("Sample_Rows").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("Estimated_Health_Score"),
    )


TOP_PRODUCTS_FOLDED_SQL = """
SELECT min(Product_Name) AS Product_Name, CAST(sum(Quantity) AS BIGINT) AS Total_Units_Sold,
       CAST(sum(CAST(Quantity AS DECIMAL(38,2)) * Unit_Price) AS DECIMAL(18,2)) AS Gross_Revenue
FROM clean_sales GROUP BY lower(rtrim(Product_Name, ' '))
ORDER BY Gross_Revenue DESC NULLS LAST, lower(rtrim(min(Product_Name), ' ')) ASC NULLS FIRST LIMIT 5
"""
