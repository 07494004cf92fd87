"""Declared schemas of the staging table, the two tiers and the published store."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The six sales columns, in stored order.
SALES_COLUMNS = (
    "Transaction_ID",
    "Product_Name",
    "Quantity",
    "Unit_Price",
    "Customer_Email",
    "Transaction_Date",
)

# Declared maximum lengths, in characters, of the text columns.
TEXT_WIDTHS = {"Product_Name": 100, "Customer_Email": 150}

TIER_CLEAN = "clean"
TIER_QUARANTINE = "quarantine"
TIERS = (TIER_CLEAN, TIER_QUARANTINE)


def _sales_fields() -> list[T.StructField]:
    return [
        T.StructField("Transaction_ID", T.LongType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Unit_Price", MONEY),
        T.StructField("Customer_Email", T.StringType()),
        T.StructField("Transaction_Date", T.TimestampNTZType()),
    ]


RAW_SALES = T.StructType(_sales_fields() + [T.StructField("Staged_At", T.TimestampNTZType())])

CLEAN_SALES = T.StructType(
    [T.StructField("Clean_ID", T.LongType())]
    + _sales_fields()
    + [T.StructField("Processed_At", T.TimestampNTZType())]
)

QUARANTINE_SALES = T.StructType(
    [T.StructField("Quarantine_ID", T.LongType())]
    + _sales_fields()
    + [
        T.StructField("Rejection_Reason", T.StringType()),
        T.StructField("Processed_At", T.TimestampNTZType()),
    ]
)

# Both tiers in one store, partitioned by Tier; Row_ID is the tier's own id.
PUBLISHED_TIERS = T.StructType(
    [T.StructField("Tier", T.StringType()), T.StructField("Row_ID", T.LongType())]
    + _sales_fields()
    + [
        T.StructField("Rejection_Reason", T.StringType()),
        T.StructField("Processed_At", T.TimestampNTZType()),
    ]
)

TIER_ID_COLUMN = {TIER_CLEAN: "Clean_ID", TIER_QUARANTINE: "Quarantine_ID"}
TIER_SCHEMA = {TIER_CLEAN: CLEAN_SALES, TIER_QUARANTINE: QUARANTINE_SALES}
