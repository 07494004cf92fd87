"""The mart that business reports read: sales facts with a product and a customer dimension.

Each run writes all tables to one new folder, which readers find when it is complete:

    product, customer             one row per product or customer of the facts
    fact                          one row per sale, with their keys
    product_keys, customer_keys   every key ever given, so that later runs keep them
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.rules import first_failure, sales_rules
from rowaudit.operators.checks import VERDICT_SQL
from rowaudit.operators.numbering import number_rows
from rowaudit.session import path_exists
from rowaudit.sources.outputs import latest_output, new_output


def folded_product(name: str = "Product_Name") -> Column:
    """The name without spaces around it, in lower case."""
    return F.lower(F.trim(name))


def folded_customer(address: str = "Customer_Email") -> Column:
    """The address without a final line feed, in lower case."""
    return F.lower(F.regexp_replace(address, r"\n\z", ""))


def _with_keys(names: DataFrame, name: str, key: str, earlier: DataFrame | None) -> DataFrame:
    """``earlier`` keys, and new ones after the highest of them for all other ``names``."""
    if earlier is None:
        return number_rows(names, key)
    highest = earlier.agg(F.max(key)).first()[0] or 0
    return earlier.unionByName(number_rows(names.join(earlier, name, "left_anti"), key, start=highest + 1))


def build_sales_mart(clean: DataFrame, target: str) -> DataFrame:
    """Write the mart of the clean sales that pass every rule today; returns the facts with their dimensions.

    Products are named by their most frequent spelling, of several the smallest.
    Products and customers that were in an earlier mart at ``target`` keep their keys.
    """
    spark = clean.sparkSession
    facts = clean.where(first_failure(list(sales_rules())).isNull())
    facts = facts.withColumn("_product", folded_product()).withColumn("Customer", folded_customer())
    last = latest_output(spark, target) if path_exists(spark, posixpath.join(target, "log")) else None

    def earlier(table: str) -> DataFrame | None:
        return spark.read.parquet(posixpath.join(last, table)) if last else None

    with new_output(spark, target) as run:

        def stored(rows: DataFrame, table: str) -> DataFrame:
            path = posixpath.join(run, table)
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        spellings = facts.groupBy("_product", "Product_Name").count()
        best = F.min(F.struct(-F.col("count"), "Product_Name"))["Product_Name"]
        products = spellings.groupBy("_product").agg(best.alias("Product"))
        customers = facts.select("Customer").distinct()
        product_keys = stored(_with_keys(products.select("_product"), "_product", "Product_Key", earlier("product_keys")), "product_keys")
        customer_keys = stored(_with_keys(customers, "Customer", "Customer_Key", earlier("customer_keys")), "customer_keys")
        product = stored(products.join(product_keys, "_product").select("Product_Key", "Product"), "product")
        customer = stored(customers.join(customer_keys, "Customer").select("Customer_Key", "Customer"), "customer")
        keyed = facts.join(product_keys, "_product").join(customer_keys, "Customer")
        fact = stored(
            keyed.select(
                "Clean_ID",
                "Product_Key",
                "Customer_Key",
                F.to_date("Transaction_Date").alias("Sale_Date"),
                "Quantity",
                (F.col("Quantity") * F.col("Unit_Price")).cast("decimal(29,2)").alias("Revenue"),
            ),
            "fact",
        )
    return read_mart(fact, product, customer)


def read_mart(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Each fact with the names that its keys stand for."""
    named = fact.join(product, "Product_Key").join(customer, "Customer_Key")
    return named.select("Clean_ID", "Product_Key", "Customer_Key", "Product", "Customer", "Sale_Date", "Quantity", "Revenue")


# The mart without its keys, which any product or customer may get.
SALES_MART_SQL = f"""
WITH facts AS (
    SELECT *, lower(trim(Product_Name, ' ')) AS product, lower(regexp_replace(Customer_Email, '\\n\\z', '')) AS customer
    FROM clean_sales WHERE {VERDICT_SQL} IS NULL),
spellings AS (
    SELECT product, Product_Name, row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, Product_Name) AS place
    FROM facts GROUP BY product, Product_Name)
SELECT Clean_ID, s.Product_Name AS Product, customer AS Customer, CAST(Transaction_Date AS DATE) AS Sale_Date,
       Quantity, Quantity * Unit_Price AS Revenue
FROM facts JOIN spellings s ON s.product = facts.product AND place = 1
"""
