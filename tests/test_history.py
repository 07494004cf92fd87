"""Versions of sales, merged tiers and the sales mart. Every sale is made up for the tests."""

import datetime as dt
import posixpath
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowaudit import catalog
from rowaudit.plans import history, mart
from rowaudit.sources.outputs import latest_output
from rowaudit.sources.store import TierStore
from rowaudit.sources.tables import stored_to_published
from tests.compare import duck_rows, same_multiset, spark_rows
from tests.conftest import data_folder
from tests.rows import clean_frame, clean_row, quarantine_frame, quarantine_row, raw_frame, raw_row

RUN_TIME = dt.datetime(2024, 2, 1, 3, 0)


def at(hour):
    return dt.datetime(2024, 1, 10, hour)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_merge_and_mart_equal_their_statements(spark, folder):
    path = data_folder(folder)
    assert same_multiset(spark_rows(catalog.transaction_history(spark, path)), duck_rows(path, history.TRANSACTION_HISTORY_SQL)) is None
    merged = catalog.merge_into_tiers(spark, path, run_time=RUN_TIME)
    assert same_multiset(spark_rows(merged.drop("Row_ID", "Processed_At")), duck_rows(path, history.MERGED_SALES_SQL)) is None
    built = catalog.build_sales_mart(spark, path)
    assert same_multiset(spark_rows(built.drop("Product_Key", "Customer_Key")), duck_rows(path, mart.SALES_MART_SQL)) is None


def test_one_id_with_most_rows_is_split_without_losing_its_order(spark):
    rows = [raw_row(Transaction_ID=7, Quantity=1 + hour // 2 % 2, Staged_At=at(0) + dt.timedelta(hours=hour)) for hour in range(400)]
    rows += [raw_row(Transaction_ID=i, Quantity=None) for i in (6, 6, 8)] + [raw_row(Transaction_ID=None)]
    found = history.transaction_history(raw_frame(spark, rows)).orderBy("Transaction_ID", "Version").collect()
    assert [(row.Transaction_ID, row.Version, row.Copies) for row in found] == [(6, 1, 2), *((7, i, 2) for i in range(1, 201)), (8, 1, 1)]
    hot = found[1:-1]
    assert [row.Valid_To for row in hot] == [*(row.Valid_From for row in hot[1:]), None]
    assert found[0].Rejection_Reason == "Missing/Null Values" and hot[0].Rejection_Reason is None
    assert history.transaction_history(raw_frame(spark, [])).isEmpty()


def test_versions_and_ids_go_on_from_range_to_range_without_shuffling_rows_again(spark):
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    rows = [raw_row(Transaction_ID=7, Quantity=1 + n // 90 % 2, Staged_At=at(0) + dt.timedelta(minutes=n)) for n in range(450)]
    rows += [raw_row(Transaction_ID=n // 3, Quantity=n % 2, Staged_At=at(n % 5)) for n in range(60)]
    folder = tempfile.mkdtemp(prefix="run-")
    raw_frame(spark, rows).write.parquet(posixpath.join(folder, "raw_sales.parquet"))
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        found = history.transaction_history(spark.read.parquet(posixpath.join(folder, "raw_sales.parquet")))
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows_found = {(row.Transaction_ID, row.Version): (row.Valid_From, row.Valid_To, row.Copies) for row in found.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    staged = sorted({(row[0], row[6], row[2]) for row in rows})
    want, version = {}, 0
    for place, (sale, time, quantity) in enumerate(staged):
        earlier = staged[place - 1] if place else (None,) * 3
        if sale != earlier[0]:
            version = 0
        if (sale, quantity) != (earlier[0], earlier[2]):
            version += 1
            want[sale, version] = [time, None, 0]
            if version > 1:
                want[sale, version - 1][1] = time
        want[sale, version][2] += sum((row[0], row[6], row[2]) == (sale, time, quantity) for row in rows)
    assert rows_found == {key: tuple(value) for key, value in want.items()}
    assert "SortMergeJoin" not in plan


def test_tiers_are_written_without_sorting_their_rows(spark, monkeypatch):
    seen, parquet = [], DataFrameWriter.parquet

    def write(self, path, *args, **options):
        seen.append((posixpath.basename(path)[:4], int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
        return parquet(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    base = stored_to_published(clean_frame(spark, [clean_row(1)]), quarantine_frame(spark, [quarantine_row(1, "Invalid Price")]))
    TierStore(spark, posixpath.join(tempfile.mkdtemp(prefix="run-"), "tiers")).write(base)
    assert dict(seen)["run="] >= 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_merge_replaces_resubmitted_sales_and_can_be_repeated(spark):
    clean = clean_frame(spark, [clean_row(4, Transaction_ID=1), clean_row(9, Transaction_ID=2), clean_row(10, Transaction_ID=None)])
    quarantine = quarantine_frame(spark, [quarantine_row(3, "Invalid Quantity", Transaction_ID=3, Quantity=-1)])
    raw = [raw_row(Transaction_ID=1, Quantity=5, Staged_At=at(1)), raw_row(Transaction_ID=1, Quantity=-5, Staged_At=at(2))]
    raw += [raw_row(Transaction_ID=3, Quantity=6, Staged_At=at(2)), raw_row(Transaction_ID=3, Quantity=4, Staged_At=at(2))]
    raw += [raw_row(Transaction_ID=None, Staged_At=at(1))] * 2
    target = posixpath.join(tempfile.mkdtemp(prefix="run-"), "tiers")
    base = stored_to_published(clean, quarantine)

    def merged():
        rows = history.merge_into_tiers(raw_frame(spark, raw), base, target, RUN_TIME).collect()
        assert len({(row.Tier, row.Row_ID) for row in rows}) == len(rows)
        return sorted((row.Tier, row.Transaction_ID or 0, row.Quantity) for row in rows), {row.Row_ID for row in rows if row.Tier == "clean"}

    want = [("clean", 0, 1), ("clean", 2, 1), ("clean", 3, 4), ("quarantine", 0, 1), ("quarantine", 0, 1), ("quarantine", 1, -5)]
    assert merged() == (want, {9, 10, 11})
    assert merged()[0] == want
    raw.append(raw_row(Transaction_ID=None, Quantity=8, Staged_At=at(5)))
    assert merged()[0] == sorted([*want, ("quarantine", 0, 8)])


def test_mart_keeps_keys_between_runs(spark):
    target = tempfile.mkdtemp(prefix="run-")

    def built(*sales):
        rows = [clean_row(i, Product_Name=product, Customer_Email=customer) for i, (product, customer) in enumerate(sales)]
        return mart.build_sales_mart(clean_frame(spark, rows), target).orderBy("Clean_ID").collect()

    first = built((" Hub", "a@b.co\n"), ("hub", "A@b.co"), ("HUB ", "z@b.co"), ("Desk", "z@b.co"))
    assert [row.Product for row in first] == [" Hub"] * 3 + ["Desk"] and first[0].Customer == first[1].Customer == "a@b.co"
    assert len({row.Product_Key for row in first}) == len({row.Customer_Key for row in first}) == 2
    second = built(("Lamp", "new@b.co"))
    third = built(("desk", "Z@b.co"), ("hub", "a@b.co"), ("lamp", "new@b.co"))
    assert [row.Product_Key for row in third] == [first[3].Product_Key, first[0].Product_Key, second[0].Product_Key]
    assert [row.Customer_Key for row in third] == [first[3].Customer_Key, first[0].Customer_Key, second[0].Customer_Key]
    assert len({row.Product_Key for row in third}) == 3
    assert built() == []
    assert spark.read.parquet(posixpath.join(latest_output(spark, target), "product_keys")).agg(F.count("*")).first()[0] == 3
