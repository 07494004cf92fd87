"""Lists for the people who look after the data: odd prices, likely addresses, worklists.

The ``*_SQL`` constants state what a job returns as DuckDB SQL over views named
``raw_sales``, ``clean_sales`` and ``quarantine_sales``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.functions.measures import abs_sale_value, money
from rowaudit.functions.rules import EMAIL_PATTERN, MALFORMED_EMAIL, first_failure, not_matching, sales_rules
from rowaudit.operators.audit import REASON
from rowaudit.operators.checks import VERDICT_SQL
from rowaudit.operators.following import next_of_same_key
from rowaudit.operators.sampling import priority_sample
from rowaudit.session import saved


def price_outliers(clean: DataFrame, k: float = 3) -> DataFrame:
    """Clean rows whose price is more than ``k`` times the product's usual one, or less than a ``k``-th of it.

    The usual price is the lower median. It comes from the number of rows at each
    price, so a popular product's rows are never brought together. Null and
    negative prices are left out.
    """
    factor = F.lit(Decimal(str(k)))
    priced = clean.where("Unit_Price >= 0")
    prices = priced.groupBy("Product_Name", "Unit_Price").count()
    product = Window.partitionBy("Product_Name")
    up_to = F.sum("count").over(product.orderBy("Unit_Price"))
    reached = prices.select("Product_Name", "Unit_Price", up_to.alias("up_to"), F.sum("count").over(product).alias("total"))
    usual = reached.where("2 * up_to >= total").groupBy(F.col("Product_Name").alias("_product")).agg(F.min("Unit_Price").alias("Usual_Price"))
    far = (F.col("Unit_Price") > factor * F.col("Usual_Price")) | (factor * F.col("Unit_Price") < F.col("Usual_Price"))
    joined = priced.join(usual, F.col("Product_Name").eqNullSafe(F.col("_product"))).where(far)
    return joined.select("Clean_ID", "Transaction_ID", "Product_Name", "Unit_Price", "Usual_Price")


PRICE_OUTLIERS_SQL = """
WITH usual AS (SELECT Product_Name, quantile_disc(Unit_Price, 0.5) AS Usual_Price
               FROM clean_sales WHERE Unit_Price >= 0 GROUP BY Product_Name)
SELECT Clean_ID, Transaction_ID, c.Product_Name, Unit_Price, Usual_Price
FROM clean_sales c JOIN usual u ON c.Product_Name IS NOT DISTINCT FROM u.Product_Name
WHERE Unit_Price >= 0 AND (Unit_Price > 3 * Usual_Price OR 3 * Unit_Price < Usual_Price)
"""


def _without_one(text: str) -> Column:
    """Each place of a text with what is left when its character there is taken out."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))

    def rest(place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    return F.transform(places, lambda place: F.struct(place.alias("place"), rest(place).alias("rest")))


def _edit_keys(text: str, known: bool) -> Column:
    """Hashes of which two texts share one if a single edit turns the one into the other.

    A replaced character leaves the same rest at the same place. An inserted or
    deleted one makes the rest of the longer text equal to the whole shorter one.
    """
    rests = _without_one(text)
    replaced = F.transform(rests, lambda r: F.xxhash64(r["place"], r["rest"]))
    longer, shorter = (0, -1) if known else (-1, 0)
    cut = F.transform(rests, lambda r: F.xxhash64(F.lit(longer), r["rest"]))
    return F.array_distinct(F.concat(replaced, cut, F.array(F.xxhash64(F.lit(shorter), F.col(text)))))


def email_repair_suggestions(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """For each malformed quarantined address, the known clean address one edit away, if there is just one.

    Also gives the rows and the value that wait for the repair. Addresses meet by
    hashes of what an edit leaves in place, so they are not all compared.
    """
    malformed = not_matching("Customer_Email", EMAIL_PATTERN)
    waiting = quarantine.where((F.col(REASON) == MALFORMED_EMAIL) & F.col("Customer_Email").isNotNull() & malformed)
    blocked = waiting.groupBy(F.col("Customer_Email").alias("Malformed_Email")).agg(
        F.count("*").alias("Blocked_Rows"), money(F.sum(abs_sale_value())).alias("Recoverable_Revenue")
    )
    blocked = saved(blocked, "malformed-addresses")
    known = clean.where(~malformed).select(F.regexp_replace("Customer_Email", r"\n\z", "").alias("known")).distinct()
    wrong_keys = blocked.select("Malformed_Email", F.explode(_edit_keys("Malformed_Email", known=False)).alias("key"))
    known_keys = known.select("known", F.explode(_edit_keys("known", known=True)).alias("key"))
    # An address has many more keys than its size tells, so neither side may be broadcast.
    pairs = wrong_keys.hint("merge").join(known_keys, "key").where(F.levenshtein("Malformed_Email", "known") == 1)
    candidates = pairs.select("Malformed_Email", "known").distinct().groupBy("Malformed_Email").agg(F.count("*").alias("n"), F.min("known").alias("known"))
    return blocked.join(candidates, "Malformed_Email", "left").select(
        "Malformed_Email",
        F.coalesce("n", F.lit(0)).cast("long").alias("Candidates"),
        F.when(F.col("n") == 1, F.col("known")).alias("Suggested_Email"),
        "Blocked_Rows",
        "Recoverable_Revenue",
    )


def steward_worklists(quarantine: DataFrame) -> DataFrame:
    """Every quarantined row with its priority among the rows of its reason, by blocked value.

    Rows of one value share a priority, and those without a value come last.
    ``Value_So_Far`` is what working down to the row recovers. A reason can hold most
    of the tier, so the values are added up in ranges, each in a task of its own.
    """
    value = F.col("Blocked_Value")
    rows = quarantine.withColumn("Blocked_Value", abs_sale_value())
    values = rows.where(value.isNotNull()).groupBy(REASON, "Blocked_Value").agg(F.count("*").alias("n"))
    values = values.withColumn("total", (value * F.col("n")).cast("decimal(38,2)"))
    ranges = values.repartitionByRange(F.col(REASON), value.desc()).withColumn("range", F.spark_partition_id())
    ranges = saved(ranges, "blocked-values")

    totals = ranges.groupBy(REASON, "range").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,2)").alias("total"))
    earlier = Window.partitionBy(REASON).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        REASON, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before")
    )
    inside = Window.partitionBy(REASON, "range").orderBy(value.desc())
    placed = ranges.join(F.broadcast(before), [REASON, "range"]).select(
        REASON,
        "Blocked_Value",
        (F.col("n_before") + F.sum("n").over(inside) - F.col("n") + 1).alias("Priority"),
        (F.col("total_before") + F.sum("total").over(inside)).cast("decimal(38,2)").alias("Value_So_Far"),
    )
    # Rows without a value follow all others of their reason.
    last = totals.groupBy(REASON).agg((F.sum("n") + 1).alias("after"), F.sum("total").cast("decimal(38,2)").alias("all"))
    valued = rows.where(value.isNotNull()).join(placed, [REASON, "Blocked_Value"])
    others = rows.where(value.isNull()).join(last, REASON, "left")
    others = others.withColumn("Priority", F.coalesce("after", F.lit(1))).withColumn("Value_So_Far", F.coalesce("all", F.lit(0)).cast("decimal(38,2)"))
    columns = ["Quarantine_ID", "Transaction_ID", "Product_Name", "Customer_Email", REASON, "Blocked_Value", "Priority", "Value_So_Far"]
    return valued.select(columns).unionByName(others.select(columns))


STEWARD_WORKLISTS_SQL = """
WITH v AS (SELECT *, abs(Quantity * Unit_Price) AS Blocked_Value FROM quarantine_sales)
SELECT Quarantine_ID, Transaction_ID, Product_Name, Customer_Email, Rejection_Reason, Blocked_Value,
       rank() OVER w AS Priority, coalesce(sum(Blocked_Value) OVER w, 0) AS Value_So_Far
FROM v WINDOW w AS (PARTITION BY Rejection_Reason ORDER BY Blocked_Value DESC NULLS LAST)
"""


def resubmission_matches(raw: DataFrame, quarantine: DataFrame) -> DataFrame:
    """For each quarantined row, the next valid staged sale of the same product to the same buyer.

    Such a sale was most likely entered again, so nobody needs to repair the row. Of
    several at one time the smallest id counts, then the latest staged, the smallest
    quantity and the smallest price. Rows without buyer, product or date, or with a
    malformed address, have no match and take no part in the search.
    """
    by, time = ["Customer_Email", "Product_Name"], "Transaction_Date"
    newest_first = F.expr("TIMESTAMP_NTZ '9999-12-31 00:00:00'") - F.col("Staged_At")
    match = F.struct("Transaction_ID", newest_first.alias("age"), "Quantity", "Unit_Price").alias("next")
    valid = raw.where(first_failure(sales_rules()).isNull()).select(*by, time, match)
    rows = quarantine.select("Quarantine_ID", REASON, *by, time)
    searchable = ~not_matching("Customer_Email", EMAIL_PATTERN) & F.col("Product_Name").isNotNull() & F.col(time).isNotNull()
    # The date of the match is part of it, so that it comes back with the row.
    valid = valid.withColumn("next", F.struct("next.*", F.col(time).alias("date")))
    found = next_of_same_key(rows.where(searchable), valid, by, time)
    found = found.unionByName(rows.where(~searchable), allowMissingColumns=True)
    return found.select(
        "Quarantine_ID",
        REASON,
        F.col("next.Transaction_ID").alias("Match_ID"),
        F.col("next.date").alias("Match_Date"),
        F.col("next.Quantity").alias("Match_Quantity"),
        F.col("next.Unit_Price").alias("Match_Unit_Price"),
    )


RESUBMISSION_MATCHES_SQL = f"""
WITH valid AS (SELECT * FROM raw_sales WHERE {VERDICT_SQL} IS NULL),
ranked AS (
  SELECT q.Quarantine_ID, v.*, row_number() OVER (
           PARTITION BY q.Quarantine_ID
           ORDER BY v.Transaction_Date, v.Transaction_ID, v.Staged_At DESC, v.Quantity, v.Unit_Price) AS place
  FROM quarantine_sales q JOIN valid v ON v.Customer_Email = q.Customer_Email AND v.Product_Name = q.Product_Name
       AND v.Transaction_Date >= q.Transaction_Date)
SELECT q.Quarantine_ID, q.Rejection_Reason, r.Transaction_ID AS Match_ID, r.Transaction_Date AS Match_Date,
       r.Quantity AS Match_Quantity, r.Unit_Price AS Match_Unit_Price
FROM quarantine_sales q LEFT JOIN ranked r ON r.Quarantine_ID = q.Quarantine_ID AND r.place = 1
"""


def audit_sample(clean: DataFrame, quarantine: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """``size`` sales of the clean tier and of each reason, valuable ones more likely.

    ``Weight`` is the revenue that a drawn sale stands for. Its sum over any product, day or
    buyer estimates the revenue of all their sales without bias.
    """
    columns = ["Tier", "Row_ID", REASON, "Value"]
    tiers = clean.select(F.lit("clean").alias("Tier"), F.col("Clean_ID").alias("Row_ID"), F.lit(None).cast("string").alias(REASON), abs_sale_value().alias("Value"))
    tiers = tiers.unionByName(quarantine.select(F.lit("quarantine").alias("Tier"), F.col("Quarantine_ID").alias("Row_ID"), REASON, abs_sale_value().alias("Value")))
    return priority_sample(tiers, ["Tier", REASON], ["Row_ID"], "Value", size, seed).select(*columns, "Weight")


def _status(clean: str, quarantine: str) -> Column:
    good, bad = F.col(clean) > 0, F.col(quarantine) > 0
    return F.when(good & bad, "mixed").when(good, "clean").when(bad, "quarantine").otherwise("absent")


def compare_last_run(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """How many transactions an audit of staging would move between the tiers.

    Each transaction id has a status in the published tiers and one in staging:
    clean, quarantine, mixed or absent. Rows without an id are left out.
    """
    fails = first_failure(sales_rules()).isNotNull()
    places = ("published_clean", "published_quarantine", "staged_clean", "staged_quarantine")
    seen = (
        clean.select("Transaction_ID", F.lit(places[0]).alias("place"))
        .unionByName(quarantine.select("Transaction_ID", F.lit(places[1]).alias("place")))
        .unionByName(raw.select("Transaction_ID", F.when(fails, places[3]).otherwise(places[2]).alias("place")))
    )
    ids = seen.where("Transaction_ID is not null").groupBy("Transaction_ID").agg(*(F.count_if(F.col("place") == name).alias(name) for name in places))
    return ids.groupBy(_status(*places[:2]).alias("Published_Status"), _status(*places[2:]).alias("Staged_Status")).agg(
        F.count("*").alias("Transactions"),
        F.sum(F.col(places[0]) + F.col(places[1])).alias("Published_Rows"),
        F.sum(F.col(places[2]) + F.col(places[3])).alias("Staged_Rows"),
    )


COMPARE_LAST_RUN_SQL = f"""
WITH published AS (
  SELECT Transaction_ID, count(*) AS n, CASE WHEN min(tier) = max(tier) THEN min(tier) ELSE 'mixed' END AS status
  FROM (SELECT Transaction_ID, 'clean' AS tier FROM clean_sales
        UNION ALL SELECT Transaction_ID, 'quarantine' FROM quarantine_sales)
  WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID),
staged AS (
  SELECT Transaction_ID, count(*) AS n, CASE WHEN min(tier) = max(tier) THEN min(tier) ELSE 'mixed' END AS status
  FROM (SELECT Transaction_ID, CASE WHEN {VERDICT_SQL} IS NULL THEN 'clean' ELSE 'quarantine' END AS tier FROM raw_sales)
  WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID)
SELECT coalesce(p.status, 'absent') AS Published_Status, coalesce(s.status, 'absent') AS Staged_Status,
       count(*) AS Transactions, coalesce(sum(p.n), 0) AS Published_Rows, coalesce(sum(s.n), 0) AS Staged_Rows
FROM published p FULL JOIN staged s USING (Transaction_ID) GROUP BY ALL
"""
