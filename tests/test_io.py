import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowaudit import catalog
from rowaudit.operators import checks
from rowaudit.session import saved
from rowaudit.sources import jdbc
from rowaudit.sources import tables as io
from rowaudit.sources.schemas import RAW_SALES, TIER_CLEAN, TIER_QUARANTINE
from rowaudit.streaming.audit_stream import read_staging_stream
from tests.conftest import data_folder
from tests.rows import clean_frame, clean_row, quarantine_frame, quarantine_row, raw_frame, raw_row


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_read_fails_on_missing_or_retyped_column(spark):
    folder = _scratch()
    df = raw_frame(spark, [raw_row()])
    df.drop("Customer_Email").write.parquet(os.path.join(folder, "missing"))
    df.withColumn("Quantity", F.col("Quantity").cast("string")).write.parquet(os.path.join(folder, "retyped"))
    with pytest.raises(io.SchemaMismatch, match="missing column Customer_Email"):
        io.read_table(spark, os.path.join(folder, "missing"), RAW_SALES)
    with pytest.raises(io.SchemaMismatch, match="Quantity is string"):
        io.read_table(spark, os.path.join(folder, "retyped"), RAW_SALES)


def test_read_names_the_one_file_that_lacks_a_column(spark):
    path = os.path.join(_scratch(), "part files")
    df = raw_frame(spark, [raw_row()])
    df.coalesce(1).write.parquet(path)
    whole = set(os.listdir(path))
    assert io.read_table(spark, path, RAW_SALES).count() == 1
    df.coalesce(1).drop("Customer_Email").write.mode("append").parquet(path)
    (short,) = (name for name in set(os.listdir(path)) - whole if name.startswith("part-"))
    with pytest.raises(io.SchemaMismatch, match="Customer_Email"):
        io.read_table(spark, path, RAW_SALES)
    with pytest.raises(io.SchemaMismatch, match=short):
        io.check_files(spark, _files(spark, path), RAW_SALES)
    with pytest.raises(io.SchemaMismatch, match="Customer_Email"):
        read_staging_stream(spark, path)


def _files(spark, path):
    return spark.read.schema(RAW_SALES).parquet(path).inputFiles()


def test_range_query_quotes_the_column():
    assert jdbc.bounds_query("jdbc:postgresql://host/db", "staging", "Transaction_ID") == (
        '(SELECT MIN("Transaction_ID") AS lo, MAX("Transaction_ID") AS hi FROM staging) b'
    )
    assert "MIN(`Transaction_ID`)" in jdbc.bounds_query("jdbc:mysql://host/db", "staging", "Transaction_ID")


def test_missing_table_is_an_error(spark):
    with pytest.raises(PySparkException):
        io.SalesTables(spark, _scratch()).clean()


def test_conform_refuses_long_values_and_keeps_short_ones(spark):
    ok = raw_frame(spark, [raw_row(Product_Name=" " * 100, Customer_Email="e" * 150)])
    assert checks.conform(ok, RAW_SALES).collect()[0]["Product_Name"] == " " * 100
    too_long = raw_frame(spark, [raw_row(), raw_row(Customer_Email="e" * 151)])
    with pytest.raises(Exception, match="Customer_Email longer than 150"):
        checks.conform(too_long, RAW_SALES).collect()


def test_width_violations_flags_each_column(spark):
    df = raw_frame(spark, [raw_row(Product_Name="p" * 101), raw_row(Customer_Email="e" * 151), raw_row()])
    got = sorted((r["Product_Too_Long"], r["Email_Too_Long"]) for r in checks.width_violations(df).collect())
    assert got == [(False, True), (True, False)]


def test_stage_overwrite_replaces_earlier_rows(spark):
    path = os.path.join(_scratch(), "staging")
    io.stage_overwrite(raw_frame(spark, [raw_row(Transaction_ID=i) for i in range(5)]), path)
    io.stage_overwrite(raw_frame(spark, [raw_row(Transaction_ID=99)]), path)
    assert [r["Transaction_ID"] for r in io.read_table(spark, path, RAW_SALES).collect()] == [99]


def test_publish_clears_a_tier_that_is_now_empty(spark):
    target = os.path.join(_scratch(), "tiers")
    both = io.stored_to_published(
        clean_frame(spark, [clean_row(1)]), quarantine_frame(spark, [quarantine_row(1, "Invalid Price")])
    )
    io.publish(both, target)
    io.publish(io.stored_to_published(clean_frame(spark, [clean_row(1)]), quarantine_frame(spark, [])), target)
    back = io.read_published(spark, target)
    assert back.where("Tier = 'quarantine'").count() == 0
    assert io.published_to_stored(back, TIER_QUARANTINE).count() == 0
    io.publish(io.stored_to_published(clean_frame(spark, []), quarantine_frame(spark, [])), target)
    assert io.read_published(spark, target).count() == 0


# Awkward but made-up values that a CSV export must carry unchanged.
AWKWARD = [
    "  leading and trailing  ",
    'say "hi", then go',
    "line\nbreak",
    "crlf\r\nend",
    "caf\xe9 üß 中",
    "   ",
    "a,b,c",
    '"',
]


def test_csv_round_trip_keeps_values(spark):
    rows = [
        clean_row(i, Product_Name=v, Customer_Email=v, Unit_Price=Decimal("1234.05"),
                  Transaction_Date=dt.datetime(2024, 1, 7, 10, 59, 1, 123456))
        for i, v in enumerate(AWKWARD, start=1)
    ]
    rows += [clean_row(100, Product_Name="", Customer_Email=None)]
    clean = clean_frame(spark, rows)
    out = _scratch()
    written = io.export_csv({TIER_CLEAN: clean, TIER_QUARANTINE: quarantine_frame(spark, [])}, out)
    assert written == [TIER_CLEAN]
    assert not os.path.exists(os.path.join(out, io.CSV_EXPORT_NAMES[TIER_QUARANTINE]))
    back = {r["Clean_ID"]: r for r in io.read_csv_export(spark, out, TIER_CLEAN).collect()}
    for i, v in enumerate(AWKWARD, start=1):
        assert back[i]["Product_Name"] == v and back[i]["Customer_Email"] == v
        assert back[i]["Unit_Price"] == Decimal("1234.05")
        assert back[i]["Transaction_Date"] == dt.datetime(2024, 1, 7, 10, 59, 1, 123456)
    assert back[100]["Product_Name"] is None and back[100]["Customer_Email"] is None
    header = open(next(
        os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(out, "validated_sales")) for f in fs
        if f.endswith(".csv")
    ), encoding="utf-8").readline().strip()
    assert header.split(",")[0] == "Clean_ID"


def test_conform_or_reject_keeps_every_row(spark):
    folder = data_folder("sf0.001")
    out = catalog.conform_or_reject(spark, folder)
    raw = io.SalesTables(spark, folder).raw()
    assert out.drop("Output", "Product_Too_Long", "Email_Too_Long").exceptAll(raw).isEmpty() and out.count() == raw.count()
    conformed = out.where("Output = 'conformed'").select(*RAW_SALES.fieldNames())
    assert checks.conform(conformed, RAW_SALES).count() == conformed.count() > 0
    assert out.where("Output = 'rejected' and not Product_Too_Long and not Email_Too_Long").isEmpty()
    with pytest.raises(checks.WidthExceeded, match="Product_Name longer than 100"):
        catalog.conform_schema(spark, folder)


def test_saving_rows_leaves_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    rows = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "groups")
    waited = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < waited:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 7
