"""Worklists, repair suggestions and refreshes on small tables. Every address and sale is made up for the tests."""

import os
import tempfile
from decimal import Decimal

import pytest

from rowaudit import catalog
from rowaudit.plans import refresh, review
from rowaudit.sources.outputs import latest_output
from tests.rows import clean_frame, clean_row, edge_rows, quarantine_frame, quarantine_row, raw_frame

KNOWN = ["anna@shop.org", "anne@shop.org", "bob@shop.org", "b\xf6b@shop.org", "aa@b.co\n", "zoe@shop.org"]
WRONG = ["annashop.org", "ann?@shop.org", "bob@@shop.org", "b\xf6b @shop.org", "aa@b.co ", "a@a@b.co", "", "zoe@shoporg", "bbo @shop.org"]


def one_edit(a, b):
    rests = {(i, a[:i] + a[i + 1 :]) for i in range(len(a))}, {(i, b[:i] + b[i + 1 :]) for i in range(len(b))}
    return a != b and (a in {r for _, r in rests[1]} or b in {r for _, r in rests[0]} or bool(rests[0] & rests[1]))


def test_keys_of_addresses_are_not_broadcast(spark):
    clean = clean_frame(spark, [clean_row(i, Customer_Email=e) for i, e in enumerate(KNOWN)])
    rows = [quarantine_row(i, "Malformed Email", Customer_Email=e) for i, e in enumerate(WRONG)]
    plan = review.email_repair_suggestions(clean, quarantine_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan


def test_repair_suggestions_equal_a_full_comparison(spark):
    clean = clean_frame(spark, [clean_row(i, Customer_Email=e) for i, e in enumerate(KNOWN + KNOWN[:2] + ["no address"])])
    rows = [quarantine_row(i, "Malformed Email", Customer_Email=e, Quantity=-2) for i, e in enumerate(WRONG + WRONG[:1])]
    rows += [quarantine_row(50, "Malformed Email", Customer_Email="bob@shop.org"), quarantine_row(51, "Invalid Price", Customer_Email="x")]
    rows += [quarantine_row(52, "Malformed Email", Customer_Email=None), quarantine_row(53, "Malformed Email", Customer_Email="no value", Quantity=None)]
    want = {"no value": (0, None, 1, None)}
    for place, wrong in enumerate(WRONG):
        found = [k.strip() for k in KNOWN if one_edit(wrong, k.strip())]
        blocked = 2 if place == 0 else 1
        want[wrong] = len(found), found[0] if len(found) == 1 else None, blocked, Decimal(20 * blocked)
    out = review.email_repair_suggestions(clean, quarantine_frame(spark, rows))
    assert {row[0]: tuple(row[1:]) for row in out.collect()} == want
    assert {count for count, *_ in want.values()} == {0, 1, 2}
    assert review.email_repair_suggestions(clean.limit(0), quarantine_frame(spark, [])).isEmpty()


def small_folder(spark, raw, clean, quarantine):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, frame in (("raw", raw_frame(spark, raw)), ("clean", clean_frame(spark, clean)), ("quarantine", quarantine_frame(spark, quarantine))):
        frame.write.parquet(os.path.join(folder, f"{name}_sales.parquet"))
    return folder


def test_worklist_files_follow_the_priorities(spark):
    quantities = [3, 1, None, 3, 7, None]
    folder = small_folder(spark, [], [], [quarantine_row(i, "Invalid Price", Quantity=q) for i, q in enumerate(quantities)])
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "lists")
    rows = {r.Quarantine_ID: (r.Priority, r.Value_So_Far) for r in catalog.steward_worklists(spark, folder, target).collect()}
    assert rows == {4: (1, 70), 0: (2, 130), 3: (2, 130), 1: (4, 140), 2: (5, 140), 5: (5, 140)}
    target = latest_output(spark, target)
    (worklist,) = [name for name in os.listdir(target) if name.startswith("Worklist=")]
    files = sorted(name for name in os.listdir(os.path.join(target, worklist)) if name.endswith(".parquet"))
    stored = [r.Quarantine_ID for name in files for r in spark.read.parquet(os.path.join(target, worklist, name)).collect()]
    assert stored == [4, 0, 3, 1, 2, 5]


def test_refresh_without_staged_rows_reports_the_stored_tiers(spark):
    folder = small_folder(spark, [], [clean_row(1)], [quarantine_row(1, "Malformed Email", Quantity=3)])
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "reports")
    row = catalog.audit_and_report(spark, folder, out=out).first()
    assert tuple(row) == (0, 1, 1, 50, "CRITICAL", 10, 30, 30)
    assert len(os.listdir(latest_output(spark, out))) == 15
    assert catalog.backfill_daily_runs(spark, folder).isEmpty()


def test_a_repeated_backfill_stores_every_row_once(spark):
    folder = small_folder(spark, edge_rows(), [], [])
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "tiers")
    first = catalog.backfill_daily_runs(spark, folder, target).collect()
    assert catalog.backfill_daily_runs(spark, folder, target).collect() == first
    assert catalog.scan_tiers(spark, target).count() == len(edge_rows()) == first[-1].Total_Clean + first[-1].Total_Quarantine


def test_jobs_can_be_repeated_into_one_folder(spark, tmp_path, monkeypatch):
    folder = small_folder(spark, edge_rows(), [clean_row(1)], [quarantine_row(1, "Malformed Email", Quantity=3)])
    jobs = {
        "dashboard": lambda out: catalog.dashboard_snapshot(spark, folder, out),
        "conformed": lambda out: catalog.conform_or_reject(spark, folder, out),
        "worklists": lambda out: catalog.steward_worklists(spark, folder, out),
        "refresh": lambda out: catalog.audit_and_report(spark, folder, target=f"{out}-tiers", out=out),
    }
    for name, job in jobs.items():
        out = str(tmp_path / name)
        first = sorted(job(out).collect(), key=str)
        before = latest_output(spark, out)
        assert sorted(job(out).collect(), key=str) == first
        assert latest_output(spark, out) != before

    def stopped(*_):
        raise RuntimeError("stopped")

    last = latest_output(spark, str(tmp_path / "refresh"))
    monkeypatch.setattr(refresh, "write_reports", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs["refresh"](str(tmp_path / "refresh"))
    assert latest_output(spark, str(tmp_path / "refresh")) == last
