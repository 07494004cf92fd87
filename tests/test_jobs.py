import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowaudit import catalog
from rowaudit.plans import jobs
from rowaudit.sources import tables as io
from rowaudit.sources.outputs import latest_output
from rowaudit.sources.schemas import SALES_COLUMNS
from tests.compare import norm
from tests.conftest import data_folder
from tests.rows import clean_frame, clean_row, edge_rows, quarantine_frame, quarantine_row, raw_frame, raw_row

RUN = dt.datetime(2024, 1, 8, 2, 0)


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def _multiset(df, cols):
    from collections import Counter

    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def _dense(df):
    for r in df.groupBy("Tier").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Row_ID").alias("d"),
                                     F.min("Row_ID").alias("lo"), F.max("Row_ID").alias("hi")).collect():
        assert r["n"] == r["d"] and r["lo"] == 1 and r["hi"] == r["n"], r


def test_audit_run_publishes_every_row_once(spark):
    target = os.path.join(_scratch(), "tiers")
    raw = io.SalesTables(spark, data_folder("sf0.01")).raw()
    counts = jobs.audit_run(raw, target, RUN)
    back = io.read_published(spark, target)
    assert counts.rows_extracted == raw.count() == back.count()
    assert counts.rows_clean == back.where("Tier = 'clean'").count()
    assert _multiset(back, SALES_COLUMNS) == _multiset(raw, SALES_COLUMNS)
    _dense(back)
    assert back.where(F.col("Processed_At") != F.lit(RUN)).count() == 0
    assert back.where("Tier = 'clean' AND Rejection_Reason IS NOT NULL").count() == 0
    assert back.where("Tier = 'quarantine' AND Rejection_Reason IS NULL").count() == 0


def test_rerun_replaces_and_empty_input_keeps_previous(spark):
    target = os.path.join(_scratch(), "tiers")
    jobs.audit_run(raw_frame(spark, edge_rows()), target, RUN)
    first = sorted(map(tuple, io.read_published(spark, target).collect()))
    empty = jobs.audit_run(raw_frame(spark, []), target, RUN + dt.timedelta(days=1))
    assert not empty.written and empty.rows_extracted == 0
    assert sorted(map(tuple, io.read_published(spark, target).collect())) == first
    jobs.audit_run(raw_frame(spark, edge_rows()), target, RUN)
    assert sorted(map(tuple, io.read_published(spark, target).collect())) == first


def test_all_clean_run_empties_quarantine(spark):
    target = os.path.join(_scratch(), "tiers")
    jobs.audit_run(raw_frame(spark, edge_rows()), target, RUN)
    clean_only = [raw_row(Transaction_ID=i) for i in range(1, 4)]
    jobs.audit_run(raw_frame(spark, clean_only), target, RUN)
    back = io.read_published(spark, target)
    assert back.where("Tier = 'quarantine'").count() == 0
    assert sorted(r["Row_ID"] for r in back.collect()) == [1, 2, 3]
    clean = io.published_to_stored(back, "clean")
    assert clean.columns[0] == "Clean_ID"


def test_audit_run_job_reads_back(spark):
    out = catalog.audit_run(spark, data_folder("odd"), run_time=RUN)
    raw = io.SalesTables(spark, data_folder("odd")).raw()
    assert _multiset(out, SALES_COLUMNS) == _multiset(raw, SALES_COLUMNS)
    _dense(out)


def test_dry_run_writes_nothing(spark):
    row = jobs.dry_run(raw_frame(spark, edge_rows())).first()
    assert (row["Rows_Read"], row["Clean_Rows"], row["Quarantined_Rows"]) == (20, 5, 15)
    assert str(row["Health_Score_Percentage"]) == "25.00" and row["System_Status"] == "CRITICAL"
    empty = jobs.dry_run(raw_frame(spark, [])).first()
    assert empty["Health_Score_Percentage"] is None and empty["System_Status"] == "CRITICAL"


def test_incremental_numbers_on_from_stored_ids(spark):
    stored = io.stored_to_published(
        clean_frame(spark, [clean_row(7), clean_row(9)]),
        quarantine_frame(spark, [quarantine_row(3, "Invalid Price")]),
    )
    mark = dt.datetime(2024, 1, 7, 12, 0)
    rows = [raw_row(Transaction_ID=i, Staged_At=mark + dt.timedelta(hours=i - 3)) for i in range(1, 7)]
    rows += [raw_row(Transaction_ID=9, Quantity=0, Staged_At=mark + dt.timedelta(hours=5))] * 2
    out = jobs.incremental_rows(raw_frame(spark, rows), stored, mark, RUN).collect()
    clean_ids = sorted(r["Row_ID"] for r in out if r["Tier"] == "clean")
    quarantine_ids = sorted(r["Row_ID"] for r in out if r["Tier"] == "quarantine")
    assert clean_ids == [10, 11, 12] and quarantine_ids == [4, 5]


def test_incremental_runs_store_each_row_once(spark):
    target, folder = os.path.join(_scratch(), "tiers"), data_folder("sf0.01")
    t = io.SalesTables(spark, folder)
    base = io.stored_to_published(t.clean(), t.quarantine())
    mark = dt.datetime(2025, 12, 1)
    first = catalog.incremental_audit(spark, folder, mark=mark, run_time=RUN, target=target)
    staged = t.raw().where(F.col("Staged_At") > F.lit(mark).cast("timestamp_ntz"))
    assert _multiset(first, SALES_COLUMNS) == _multiset(staged, SALES_COLUMNS)
    stored = io.read_published(spark, target)
    assert stored.count() == base.count() + first.count()
    assert base.exceptAll(stored).isEmpty(), "rows stored before keep their ids and times"
    for earlier in (mark, dt.datetime(2025, 11, 1)):
        assert catalog.incremental_audit(spark, folder, mark=earlier, run_time=RUN, target=target).isEmpty()
    assert io.read_published(spark, target).count() == stored.count()
    ids = stored.groupBy("Tier").agg(F.count("*").alias("n"), F.count_distinct("Row_ID").alias("d")).collect()
    assert all(row.n == row.d for row in ids)


def test_failed_publish_keeps_the_old_tiers_and_reports_read_the_store(spark):
    target, folder = os.path.join(_scratch(), "tiers"), data_folder("sf0.001")
    published = catalog.audit_run(spark, folder, run_time=RUN, target=target)
    health = catalog.health_summary(spark, target).first()
    assert health["Total_Clean"] == published.where("Tier = 'clean'").count() > 0
    broken = published.withColumn("Row_ID", F.when(F.col("Row_ID") < 5, F.col("Row_ID")).otherwise(F.raise_error(F.lit("broken off"))))
    with pytest.raises(Exception, match="broken off"):
        io.publish(broken, target)
    assert catalog.health_summary(spark, target).first() == health


def test_jobs_refuse_to_write_into_their_source(spark):
    folder = data_folder("sf0.001")
    with pytest.raises(ValueError, match="source table"):
        catalog.audit_run(spark, folder, target=os.path.join(folder, "raw_sales.parquet"))


def test_second_release_into_a_store_releases_nothing(spark):
    target, folder = os.path.join(_scratch(), "tiers"), data_folder("sf0.01")
    assert not catalog.release_repaired_rows(spark, folder, run_time=RUN, target=target).isEmpty()
    assert catalog.release_repaired_rows(spark, folder, run_time=RUN, target=target).isEmpty()


def test_release_moves_passing_rows(spark):
    clean = clean_frame(spark, [clean_row(1), clean_row(5)])
    quarantine = quarantine_frame(
        spark,
        [
            quarantine_row(1, "Malformed Email"),
            quarantine_row(2, "Invalid Quantity", Quantity=0),
            quarantine_row(3, "Invalid Price"),
        ],
    )
    released = jobs.released_rows(clean, quarantine, RUN).checkpoint()
    got = sorted((r["Quarantine_ID"], r["New_Clean_ID"], r["Previous_Reason"]) for r in released.collect())
    assert [g[0] for g in got] == [1, 3] and sorted(g[1] for g in got) == [6, 7]
    after = jobs.tiers_after_release(clean, quarantine, released)
    assert after.where("Tier = 'quarantine'").select("Row_ID").collect()[0][0] == 2
    assert after.where("Tier = 'clean'").count() == 4


def test_release_job_on_tables(spark):
    out = catalog.release_repaired_rows(spark, data_folder("sf0.01"), run_time=RUN)
    t = io.SalesTables(spark, data_folder("sf0.01"))
    top = t.clean().agg(F.max("Clean_ID")).first()[0]
    ids = sorted(r["New_Clean_ID"] for r in out.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


@pytest.mark.parametrize("run_time", [RUN, "2024-01-08 02:00:00"])
def test_stamp_is_one_value(spark, run_time):
    df = catalog.stamp_processed_at(spark, data_folder("sf0.001"), run_time=run_time)
    assert df.select("Processed_At").distinct().collect()[0][0] == RUN


def test_audit_run_refuses_a_write_that_differs_from_the_count(spark, monkeypatch):
    target = os.path.join(_scratch(), "tiers")
    real = jobs.number_tiers

    def one_row_short(*args, **kwargs):
        return real(*args, **kwargs).where(F.col("Row_ID") != 1)

    monkeypatch.setattr(jobs, "number_tiers", one_row_short)
    with pytest.raises(RuntimeError, match="not numbered 1 to"):
        jobs.audit_run(raw_frame(spark, edge_rows()), target, RUN)


def test_dashboard_snapshot_writes_side_outputs(spark):
    out = os.path.join(_scratch(), "dashboard")
    health = catalog.dashboard_snapshot(spark, data_folder("sf0.001"), out=out).first()
    assert health["Active_Rules"] == 4
    out = latest_output(spark, out)
    reasons = spark.read.parquet(os.path.join(out, "reason_frequencies"))
    assert reasons.agg(F.sum("Frequency")).first()[0] == health["Total_Quarantine"]
    assert io.read_csv_export(spark, out, "clean").count() == health["Total_Clean"]
    assert io.read_csv_export(spark, out, "quarantine").count() == health["Total_Quarantine"]


def test_write_jobs_on_odd_tables(spark):
    folder = data_folder("odd")
    t = io.SalesTables(spark, folder)
    released = catalog.release_repaired_rows(spark, folder, run_time=RUN).collect()
    top = t.clean().agg(F.max("Clean_ID")).first()[0] or 0
    assert sorted(r["New_Clean_ID"] for r in released) == list(range(top + 1, top + 1 + len(released)))
    store = os.path.join(_scratch(), "appended")
    appended = catalog.incremental_audit(spark, folder, mark=dt.datetime(2025, 6, 1), run_time=RUN, target=store)
    staged = t.raw().where(F.col("Staged_At") > F.lit("2025-06-01 00:00:00").cast("timestamp_ntz"))
    assert _multiset(appended, SALES_COLUMNS) == _multiset(staged, SALES_COLUMNS)
    starts = {r["Tier"]: r["lo"] for r in appended.groupBy("Tier").agg(F.min("Row_ID").alias("lo")).collect()}
    assert starts.get("clean", top + 1) == top + 1
    ids = catalog.surrogate_ids(spark, folder)
    _dense(ids)
    assert ids.count() == t.raw().count()


def test_audit_run_over_jdbc_with_tables_standing_in(spark, monkeypatch):
    # No database is available here: Parquet folders stand in for the three tables.
    from rowaudit.sources import jdbc
    from rowaudit.sources.schemas import CLEAN_SALES, QUARANTINE_SALES

    folder = _scratch()
    raw = io.SalesTables(spark, data_folder("sf0.01")).raw()
    raw.select(*SALES_COLUMNS).write.parquet(os.path.join(folder, "staging"))
    loads = []

    def read_table(spark_, url, table, schema, range_column, num_partitions=8, properties=None):
        return spark_.read.schema(schema).parquet(os.path.join(folder, table))

    def write_table(df, url, table, properties=None, batch_rows=jdbc.WRITE_BATCH_ROWS):
        loads.append(table)
        df.write.mode("overwrite").parquet(os.path.join(folder, table))

    monkeypatch.setattr(jdbc, "read_table", read_table)
    monkeypatch.setattr(jdbc, "write_table", write_table)
    counts = jobs.audit_run_jdbc(spark, "jdbc:none", "staging", "clean", "quarantine", RUN)
    assert loads == ["clean", "quarantine"]
    clean = spark.read.schema(CLEAN_SALES).parquet(os.path.join(folder, "clean"))
    quarantine = spark.read.schema(QUARANTINE_SALES).parquet(os.path.join(folder, "quarantine"))
    assert (clean.count(), quarantine.count()) == (counts.rows_clean, counts.rows_quarantined)
    both = clean.select(*SALES_COLUMNS).unionByName(quarantine.select(*SALES_COLUMNS))
    assert _multiset(both, SALES_COLUMNS) == _multiset(raw, SALES_COLUMNS)
    for tier, df, id_col in (("clean", clean, "Clean_ID"), ("quarantine", quarantine, "Quarantine_ID")):
        ids = sorted(r[0] for r in df.select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), tier
    raw.limit(0).select(*SALES_COLUMNS).write.mode("overwrite").parquet(os.path.join(folder, "staging"))
    loads.clear()
    assert not jobs.audit_run_jdbc(spark, "jdbc:none", "staging", "clean", "quarantine", RUN).written
    assert loads == []


def test_release_rerun_on_the_new_pair_releases_nothing(spark):
    t = io.SalesTables(spark, data_folder("sf0.01"))
    clean, quarantine = t.clean(), t.quarantine()
    released = jobs.released_rows(clean, quarantine, RUN).checkpoint()
    target = os.path.join(_scratch(), "tiers")
    io.publish(jobs.tiers_after_release(clean, quarantine, released), target)
    pair = io.read_published(spark, target)
    new_clean, new_quarantine = io.published_to_stored(pair, "clean"), io.published_to_stored(pair, "quarantine")
    assert new_clean.count() == clean.count() + released.count()
    assert new_quarantine.count() == quarantine.count() - released.count()
    assert jobs.released_rows(new_clean, new_quarantine, RUN).count() == 0
