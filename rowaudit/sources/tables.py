"""Read and write the sales tables as Parquet and CSV.

Every read applies a declared schema and first checks the stored schema
against it, so a missing or retyped column fails loudly instead of turning
into a column of nulls.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.sources.schemas import (
    CLEAN_SALES,
    QUARANTINE_SALES,
    RAW_SALES,
    SALES_COLUMNS,
    TIER_CLEAN,
    TIER_ID_COLUMN,
    TIER_QUARANTINE,
    TIER_SCHEMA,
)
from rowaudit.sources.store import TierStore


class SchemaMismatch(ValueError):
    """Stored columns do not match the declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise if a declared column is absent or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise if a Parquet file of a table lacks a declared column.

    Spark takes a table's schema from one file and fills columns that others lack
    with nulls. Tasks read the footers in parallel; only the first fault comes back.
    """
    names = declared.fieldNames()

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                with system.open_input_file(path) as source:
                    stored = parquet.read_schema(source).names
                lost = [name for name in names if name not in stored]
                if lost:
                    yield pd.DataFrame({"file": [file], "lost": [", ".join(lost)]})

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    fault = listed.mapInPandas(lacking, "file string, lost string").orderBy("file").first()
    if fault:
        raise SchemaMismatch(f"{fault['file']}: missing column {fault['lost']}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema``, in declared column order.

    The stored schema comes from the file footers (metadata only, no data is
    read to infer it). A missing path raises, and so does a column that any file lacks.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, path)
    files = stored.inputFiles()
    if len(files) > 1:
        check_files(spark, files, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class SalesTables:
    """The staging table and the two published tiers under one folder.

    Tables are ``raw_sales``, ``clean_sales`` and ``quarantine_sales``, each
    stored as ``<folder>/<name>.parquet`` (a file or a directory of parts). If
    the folder is a store that an audit published to, the tiers come from there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = TierStore(spark, folder)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.path("raw_sales"), RAW_SALES)

    def clean(self) -> DataFrame:
        return self._tier(TIER_CLEAN, "clean_sales", CLEAN_SALES)

    def quarantine(self) -> DataFrame:
        return self._tier(TIER_QUARANTINE, "quarantine_sales", QUARANTINE_SALES)

    def _tier(self, tier: str, name: str, schema: T.StructType) -> DataFrame:
        if self.store.exists():
            return published_to_stored(self.store.read(), tier)
        return read_table(self.spark, self.path(name), schema)


def stored_to_published(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Both stored tiers as one frame with Tier and Row_ID, in published layout."""
    c = clean.select(
        F.lit(TIER_CLEAN).alias("Tier"),
        F.col("Clean_ID").alias("Row_ID"),
        *SALES_COLUMNS,
        F.lit(None).cast("string").alias("Rejection_Reason"),
        "Processed_At",
    )
    q = quarantine.select(
        F.lit(TIER_QUARANTINE).alias("Tier"),
        F.col("Quarantine_ID").alias("Row_ID"),
        *SALES_COLUMNS,
        "Rejection_Reason",
        "Processed_At",
    )
    return c.unionByName(q)


def published_to_stored(published: DataFrame, tier: str) -> DataFrame:
    """One tier of a published frame with its own columns and id name."""
    schema = TIER_SCHEMA[tier]
    rows = published.where(F.col("Tier") == F.lit(tier)).withColumnRenamed("Row_ID", TIER_ID_COLUMN[tier])
    return rows.select(*schema.fieldNames())


def stage_overwrite(rows: DataFrame, path: str) -> None:
    """Replace the staging table at ``path`` with ``rows`` (raw columns only).

    Overwrite removes earlier contents; files become visible only when the
    job commits, so a rerun after a failed attempt leaves just the new rows.
    """
    rows.select(*RAW_SALES.fieldNames()).write.mode("overwrite").parquet(path)


def publish(published: DataFrame, target: str) -> None:
    """Replace both tiers of the store at ``target``; readers see the old pair until the new one is complete."""
    TierStore(published.sparkSession, target).write(published)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Both tiers of a published store; an empty tier reads as no rows, not an error."""
    return TierStore(spark, target).read()


# CSV settings that keep values exact: no trimming, RFC 4180 quote doubling,
# microsecond timestamps, null and '' both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
# Output names of the two exported tiers.
CSV_EXPORT_NAMES = {TIER_CLEAN: "validated_sales", TIER_QUARANTINE: "quarantine_sales"}


def export_csv(tiers: dict[str, DataFrame], out_dir: str) -> list[str]:
    """Write each non-empty tier as a CSV file set with a header, no index.

    ``tiers`` maps 'clean' and/or 'quarantine' to frames with the tier's own
    columns. Each tier goes to ``<out_dir>/<name>`` written in parallel, one
    file per partition. Returns the tiers written. Use a new ``out_dir`` for
    each export: an empty tier writes nothing, so it would leave an earlier
    export of that tier in place.
    """
    written = []
    for tier, rows in tiers.items():
        if rows.isEmpty():
            continue
        rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(posixpath.join(out_dir, CSV_EXPORT_NAMES[tier]))
        written.append(tier)
    return written


def read_csv_export(spark: SparkSession, out_dir: str, tier: str) -> DataFrame:
    """Read one exported tier back under its declared schema."""
    path = posixpath.join(out_dir, CSV_EXPORT_NAMES[tier])
    return spark.read.schema(TIER_SCHEMA[tier]).options(**CSV_READ_OPTIONS).csv(path)


# DuckDB statements of what the readers and writers return, for the test suite.
SCAN_RAW_SQL = "SELECT * FROM raw_sales"

SCAN_TIERS_SQL = """
SELECT 'clean' AS Tier, Clean_ID AS Row_ID, Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email,
       Transaction_Date, CAST(NULL AS VARCHAR) AS Rejection_Reason, Processed_At FROM clean_sales
UNION ALL
SELECT 'quarantine', Quarantine_ID, Transaction_ID, Product_Name, Quantity, Unit_Price, Customer_Email,
       Transaction_Date, Rejection_Reason, Processed_At FROM quarantine_sales
"""

# Exported text reads back with '' as null.
EXPORT_CSV_SQL = """
SELECT 'clean' AS Tier, Clean_ID AS Row_ID, Transaction_ID, nullif(Product_Name, '') AS Product_Name, Quantity,
       Unit_Price, nullif(Customer_Email, '') AS Customer_Email, Transaction_Date,
       CAST(NULL AS VARCHAR) AS Rejection_Reason, Processed_At FROM clean_sales
UNION ALL
SELECT 'quarantine', Quarantine_ID, Transaction_ID, nullif(Product_Name, ''), Quantity, Unit_Price,
       nullif(Customer_Email, ''), Transaction_Date, nullif(Rejection_Reason, ''), Processed_At FROM quarantine_sales
"""
