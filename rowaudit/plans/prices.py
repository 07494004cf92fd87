"""Price ranges of products for any period, from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of a day's sketch. Its percentiles are off by about 0.3 % of the rows.
SKETCH_SIZE = 1000
PERCENTILES = {"P05": 0.05, "P50": 0.5, "P95": 0.95}

DAILY_PRICES = T.StructType(
    [
        T.StructField("Day", T.DateType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Sales", T.LongType()),
        T.StructField("Prices", T.BinaryType()),
    ]
)


def daily_prices(clean: DataFrame) -> DataFrame:
    """For each day and product, the number of sales and a sketch of their prices in cents.

    A sketch has a bounded size however many sales it sums up, and sketches of several
    days can be merged. Rows without a date or a price are left out.
    """
    dated = clean.where("Transaction_Date is not null and Unit_Price is not null")
    cents = (F.col("Unit_Price") * 100).cast("long")
    return dated.groupBy(F.col("Transaction_Date").cast("date").alias("Day"), "Product_Name").agg(
        F.count("*").alias("Sales"), F.kll_sketch_agg_bigint(cents, F.lit(SKETCH_SIZE)).alias("Prices")
    )


def price_quantiles(daily: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Each product's 5th, 50th and 95th percentile price from the ``first`` to the ``last`` day, both included.

    Reads summaries of ``daily_prices`` and no sales. Each percentile is a price that occurred.
    """
    if first is not None:
        daily = daily.where(F.col("Day") >= F.lit(first))
    if last is not None:
        daily = daily.where(F.col("Day") <= F.lit(last))
    merged = daily.groupBy("Product_Name").agg(F.sum("Sales").alias("Sales"), F.kll_merge_agg_bigint("Prices", F.lit(SKETCH_SIZE)).alias("Prices"))
    price = {name: F.kll_sketch_get_quantile_bigint("Prices", F.lit(rank)) for name, rank in PERCENTILES.items()}
    return merged.select("Product_Name", "Sales", *((cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(name) for name, cents in price.items()))
