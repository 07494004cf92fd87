import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest

from rowaudit.operators.audit import classify, label_tiers
from rowaudit.sources.schemas import SALES_COLUMNS
from rowaudit.streaming import audit_stream as streams
from tests.compare import norm
from tests.conftest import data_folder
from tests.rows import edge_rows, raw_frame


def _stage_file(spark, rows, folder, name):
    """Write rows as one Parquet file named ``name`` inside ``folder``."""
    tmp = tempfile.mkdtemp(prefix="run-")
    raw_frame(spark, rows).coalesce(1).write.parquet(os.path.join(tmp, "out"))
    part = glob.glob(os.path.join(tmp, "out", "*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, name))


def _rows(df, cols):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_stream_audit_resumes_without_duplicates(spark):
    run = tempfile.mkdtemp(prefix="run-")
    staging, sink, ckpt = (os.path.join(run, n) for n in ("staging", "sink", "checkpoint"))
    os.makedirs(staging)
    first, second = edge_rows()[:12], edge_rows()[12:] * 3
    _stage_file(spark, first, staging, "a.parquet")
    streams.start_stream_audit(streams.read_staging_stream(spark, staging), sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 12
    _stage_file(spark, second, staging, "b.parquet")
    streams.start_stream_audit(streams.read_staging_stream(spark, staging), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    cols = ["Tier", *SALES_COLUMNS, "Staged_At", "Rejection_Reason"]
    want = label_tiers(classify(raw_frame(spark, first + second)))
    assert _rows(got, cols) == _rows(want, cols)
    assert got.where("Processed_At IS NULL").count() == 0


def test_running_counts_resume_without_double_counting(spark):
    run = tempfile.mkdtemp(prefix="run-")
    staging, sink, ckpt = (os.path.join(run, n) for n in ("staging", "sink", "checkpoint"))
    os.makedirs(staging)
    _stage_file(spark, edge_rows(), staging, "a.parquet")
    stream = streams.reason_counts(streams.read_staging_stream(spark, staging))
    streams.start_running_counts(stream, sink, ckpt).awaitTermination()
    _stage_file(spark, edge_rows(), staging, "b.parquet")
    stream = streams.reason_counts(streams.read_staging_stream(spark, staging))
    streams.start_running_counts(stream, sink, ckpt).awaitTermination()
    got = {r["Rejection_Reason"]: r["Rows"] for r in streams.current_counts(spark, sink, ["Rejection_Reason"]).collect()}
    want = Counter(r["Rejection_Reason"] for r in classify(raw_frame(spark, edge_rows() * 2)).collect())
    assert got == dict(want)


def test_late_rows_are_counted_apart(spark):
    import datetime as dt

    from tests.rows import raw_row

    sale = dt.datetime(2024, 1, 7, 10, 0)
    rows = [
        raw_row(Transaction_Date=sale, Staged_At=sale + dt.timedelta(hours=47)),
        raw_row(Transaction_Date=sale, Staged_At=sale + dt.timedelta(hours=49)),
        raw_row(Transaction_Date=sale, Staged_At=sale - dt.timedelta(hours=1)),
        raw_row(Transaction_Date=None, Staged_At=sale),
    ]
    run = tempfile.mkdtemp(prefix="run-")
    staging, sink, ckpt = (os.path.join(run, n) for n in ("staging", "sink", "checkpoint"))
    os.makedirs(staging)
    _stage_file(spark, rows, staging, "a.parquet")
    stream = streams.rejections_late_aware(streams.read_staging_stream(spark, staging))
    streams.start_running_counts(stream, sink, ckpt).awaitTermination()
    got = {
        (str(r["Transaction_Day"]), r["Rejection_Reason"]): (r["On_Time_Rows"], r["Late_Rows"])
        for r in streams.current_counts(spark, sink, ["Transaction_Day", "Rejection_Reason"]).collect()
    }
    assert got == {("2024-01-07", None): (2, 1), ("None", "Missing/Null Values"): (0, 1)}


def test_running_counts_over_several_micro_batches(spark):
    run = tempfile.mkdtemp(prefix="run-")
    staging, sink, ckpt = (os.path.join(run, n) for n in ("staging", "sink", "checkpoint"))
    os.makedirs(staging)
    rows = edge_rows()
    for i, part in enumerate([rows[:7], rows[7:14], rows[14:]]):
        _stage_file(spark, part, staging, f"{i}.parquet")
    stream = streams.reason_counts(streams.read_staging_stream(spark, staging, max_files_per_trigger=1))
    streams.start_running_counts(stream, sink, ckpt).awaitTermination()
    batches = spark.read.parquet(sink).select("batch_id").distinct().count()
    assert batches == 3
    got = {r["Rejection_Reason"]: r["Rows"] for r in streams.current_counts(spark, sink, ["Rejection_Reason"]).collect()}
    want = Counter(r["Rejection_Reason"] for r in classify(raw_frame(spark, rows)).collect())
    assert got == dict(want)


def test_registered_streams_resume_and_accept_empty_staging(spark, tmp_path):
    from rowaudit import catalog

    folder, target = str(tmp_path / "sales"), str(tmp_path / "run")
    staging = f"{folder}/raw_sales.parquet"
    raw_frame(spark, edge_rows()).limit(0).write.parquet(staging)
    assert catalog.stream_audit(spark, folder, target=f"{target}-empty").count() == 0
    for calls in (1, 2):
        raw_frame(spark, edge_rows()).write.mode("append").parquet(staging)
        assert catalog.stream_audit(spark, folder, target=f"{target}-audit").count() == 20 * calls
        counted = catalog.stream_reason_frequencies(spark, folder, target=f"{target}-reasons")
        assert sum(row["Rows"] for row in counted.collect()) == 20 * calls


def test_repeated_ids_are_reported_once_over_restarts(spark, tmp_path):
    import datetime as dt

    from rowaudit import catalog
    from tests.rows import raw_row

    start = dt.datetime(2025, 1, 1)

    def staged(*rows):
        return raw_frame(spark, [raw_row(Transaction_ID=i, Staged_At=start + dt.timedelta(days=day)) for i, day in rows])

    folder, target = str(tmp_path / "sales"), str(tmp_path / "run")
    staging = f"{folder}/raw_sales.parquet"
    batches = [[(1, 0), (1, 0), (2, 0), (None, 0), (None, 0), (3, 1)], [(1, 7), (2, 7.5), (3, 2), (4, 8)], [(1, 14.5), (4, 9), (4, 15.9), (2, 14.5)]]
    seen, want = {}, Counter()
    for batch in batches:
        for id, day in sorted(((i, d) for i, d in batch if i is not None), key=lambda row: row[1]):
            if id in seen and day - seen[id] <= 7:
                want[id, start + dt.timedelta(days=day), start + dt.timedelta(days=seen[id])] += 1
            seen[id] = day
        staged(*batch).write.mode("append").parquet(staging)
        for _ in range(2):
            found = catalog.stream_repeated_ids(spark, folder, target=target).collect()
            assert Counter(tuple(row) for row in found) == want
    assert len(want) == 6


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bursts_equal_their_statement(spark, name):
    from rowaudit import catalog
    from rowaudit.streaming.bursts import PURCHASE_BURSTS_SQL
    from tests.compare import duck_rows, same_multiset, spark_rows

    path = data_folder(name)
    assert same_multiset(spark_rows(catalog.stream_purchase_bursts(spark, path)), duck_rows(path, PURCHASE_BURSTS_SQL)) is None


def test_bursts_join_over_batches_and_count_no_row_twice(spark, tmp_path):
    import datetime as dt

    from rowaudit import catalog
    from tests.rows import raw_row

    noon = dt.datetime(2025, 1, 1, 12)

    def sale(minute, buyer="a@b.co", staged=60, **changes):
        at = noon + dt.timedelta(minutes=minute)
        return raw_row(Customer_Email=buyer, Transaction_Date=at, Staged_At=at + dt.timedelta(minutes=staged), **changes)

    folder, target = str(tmp_path / "sales"), str(tmp_path / "run")
    far_ahead = raw_row(Customer_Email="z@b.co", Transaction_Date=dt.datetime(2090, 1, 1))
    undated = raw_row(Customer_Email="a@b.co", Transaction_Date=None)
    batches = [
        [sale(0), sale(29), far_ahead, undated, sale(0, buyer=None)],
        [sale(89), sale(120, Quantity=-1), sale(150, staged=48 * 60 + 1)],
        [sale(59), sale(151)],
    ]
    late = ("a@b.co", None, None)
    # 120 and 151 are more than 30 minutes apart; 59 joins the first two batches.
    wants = [{late: (1, 1)}, {late: (2, 1)}, {late: (2, 1), ("a@b.co", noon, noon + dt.timedelta(minutes=89)): (4, 0)}]
    for batch, want in zip(batches, wants, strict=True):
        raw_frame(spark, batch).write.mode("append").parquet(f"{folder}/raw_sales.parquet")
        for _ in range(2):
            found = catalog.stream_purchase_bursts(spark, folder, target=target).collect()
            assert {tuple(row[:3]): tuple(row[3:]) for row in found} == want
