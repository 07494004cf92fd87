"""Relational databases over JDBC: parallel ranged reads, batched writes.

Reads split the table into ``num_partitions`` ranges of a numeric column so
executors fetch in parallel. Spark's first range also takes the rows whose
range column is null, so every row is fetched exactly once. Writes go from every
executor in batches (10,000 rows by default) and replace the table's
contents with TRUNCATE, keeping its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.sources.tables import check_schema

WRITE_BATCH_ROWS = 10_000


def write_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_rows: int = WRITE_BATCH_ROWS
) -> None:
    """Replace ``table``'s rows with ``df``, inserting in batches."""
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_rows))
        .options(**(properties or {}))
        .save()
    )


def bounds_query(url: str, table: str, column: str) -> str:
    """SQL for the least and greatest value of a column, with its name quoted so that upper and lower case count."""
    quote = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    name = quote + column.replace(quote, quote * 2) + quote
    return f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) b"


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    range_column: str,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``range_column``.

    Timestamps without zone are read as such; the result is checked against
    ``schema`` and returned in its column order.
    """
    properties = dict(properties or {})
    base = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true").options(**properties)
    whole = base.option("dbtable", table).load()
    # Databases differ in the case that they store names in.
    range_column = next((name for name in whole.columns if name.upper() == range_column.upper()), range_column)
    lo, hi = base.option("dbtable", bounds_query(url, table, range_column)).load().first()
    if lo is None:
        ranged = whole
    else:
        ranged = (
            base.option("dbtable", table)
            .option("partitionColumn", range_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions))
            .load()
        )
    upper = {f.name.upper(): f.name for f in ranged.schema.fields}
    renamed = ranged.select(*[F.col(upper.get(f.name.upper(), f.name)).alias(f.name) for f in schema.fields])
    out = renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    check_schema(out.schema, schema, f"{url} {table}")
    return out
