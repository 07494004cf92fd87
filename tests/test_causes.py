"""Matches, causes, samples and price ranges against plain versions. Every sale here is made up for the tests."""

import datetime as dt
import itertools
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowaudit import catalog
from rowaudit.operators.following import next_of_same_key
from rowaudit.operators.sampling import priority_sample
from rowaudit.plans import prices, review
from tests.conftest import data_folder
from tests.compare import duck_rows, same_multiset, spark_rows
from tests.rows import clean_frame, clean_row, quarantine_frame, quarantine_row, raw_frame, raw_row

START = dt.datetime(2025, 3, 3, 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(catalog.resubmission_matches, review.RESUBMISSION_MATCHES_SQL)])
def test_jobs_equal_their_statements(spark, folder, job, sql):
    assert same_multiset(spark_rows(job(spark, data_folder(folder))), duck_rows(data_folder(folder), sql)) is None


def test_next_row_across_many_ranges(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaaaaab"), "x", rng.randrange(4000)) for i in range(3000)] + [(9001, "c", "x", 5), (9002, "a", "x", 3999)]
    later = [(rng.choice("aaaab"), "x", rng.randrange(4000), i) for i in range(40)] + [("a", "x", 77, -1), ("a", "x", 77, -2)]
    left = spark.createDataFrame(rows, "id long, k string, l string, at long").repartition(5)
    right = spark.createDataFrame(later, "k string, l string, at long, n long").select("k", "l", "at", F.struct("n").alias("next"))
    shuffled = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = next_of_same_key(left, right, ["k", "l"], "at").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", shuffled)
    want = {}
    for id, key, _, at in rows:
        following = [(when, n) for k, _, when, n in later if k == key and when >= at]
        want[id] = min(following)[1] if following else None
    assert {row.id: row.next and row.next.n for row in found} == want


def test_resubmissions(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    raw = [raw_row(Transaction_ID=i, Transaction_Date=at(m), Quantity=q) for i, m, q in [(5, 10, 1), (4, 10, 2), (4, 10, 1), (3, 9, 0), (6, 30, 1)]]
    raw += [raw_row(Transaction_ID=1, Transaction_Date=at(11), Customer_Email="A@b.co"), raw_row(Transaction_ID=1, Transaction_Date=None)]
    changes = [{}, {"Transaction_Date": at(10)}, {"Transaction_Date": at(11)}, {"Transaction_Date": at(31)}, {"Customer_Email": None}]
    changes += [{"Product_Name": None}, {"Transaction_Date": None}, {"Customer_Email": "no address"}, {"Product_Name": "hub"}]
    rows = [quarantine_row(i, "Invalid Price", **{"Transaction_Date": at(0), **change}) for i, change in enumerate(changes)]
    found = review.resubmission_matches(raw_frame(spark, raw), quarantine_frame(spark, rows))
    assert {row.Quarantine_ID: (row.Match_ID, row.Match_Quantity) for row in found.collect()} == {
        0: (4, 1), 1: (4, 1), 2: (6, 1), **{i: (None, None) for i in range(3, 9)}
    }
    assert review.resubmission_matches(raw_frame(spark, raw).limit(0), quarantine_frame(spark, rows)).count() == len(rows)


def cost(rows, failures, penalty):
    n, f = sum(rows), sum(failures)
    return penalty - 2 * sum(part * math.log(part / n) for part in (f, n - f) if part)


def test_sample_weights_are_unbiased(spark):
    values = [Decimal(v) for v in (1, 1, 2, 3, 5, 8, 13, 40, 90, 300)]
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 1, Decimal(7)), ("b", 2, None), ("b", 3, Decimal(0))], "g string, id long, v decimal(10,2)")
    sums = dict.fromkeys(range(len(values)), 0.0)
    seeds = 60
    many = rows.crossJoin(spark.range(seeds).withColumnRenamed("id", "run"))
    for row in priority_sample(many, ["g", "run"], ["id"], "v", 4, seed=1).collect():
        if row.g == "a":
            sums[row.id] += row.Weight / seeds
        else:
            assert (row.id, row.Weight) == (1, 7)
    assert sum(sums.values()) == pytest.approx(float(sum(values)), rel=0.1)
    assert sums[9] == pytest.approx(300, rel=0.05)
    drawn = priority_sample(rows, ["g"], ["id"], "v", 4, seed=5)
    assert drawn.where("g = 'a'").count() == 4
    assert sorted(drawn.collect()) == sorted(priority_sample(rows.repartition(7), ["g"], ["id"], "v", 4, seed=5).collect())


def test_audit_sample_of_small_tiers_is_whole(spark):
    clean = clean_frame(spark, [clean_row(1, Quantity=3), clean_row(2, Quantity=0)])
    quarantine = quarantine_frame(spark, [quarantine_row(1, "Invalid Quantity", Quantity=-2), quarantine_row(2, "Invalid Price", Unit_Price=None)])
    assert sorted(tuple(row) for row in review.audit_sample(clean, quarantine).collect()) == [
        ("clean", 1, None, Decimal(30), 30.0), ("quarantine", 1, "Invalid Quantity", Decimal(20), 20.0)
    ]


def test_price_ranges_come_from_stored_days(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.choice("AB"), rng.randrange(3), Decimal(rng.randint(1, 100_000)) / 100) for _ in range(6000)]
    rows += [("A", None, Decimal(1)), ("A", 1, None), (None, 1, Decimal("12345678901234.56"))]
    days = [None if day is None else START + dt.timedelta(days=day) for _, day, _ in rows]
    clean = clean_frame(spark, [clean_row(i, Product_Name=p, Unit_Price=price, Transaction_Date=days[i]) for i, (p, _, price) in enumerate(rows)])
    daily = prices.daily_prices(clean)
    for first, last in ((0, 2), (1, 1), (1, 2)):
        found = prices.price_quantiles(daily, START.date() + dt.timedelta(days=first), START.date() + dt.timedelta(days=last)).collect()
        assert {row.Product_Name for row in found} == {"A", "B", None} - ({None} if first > 1 else set())
        for row in found:
            known = [price for p, day, price in rows if p == row.Product_Name and price is not None and day is not None and first <= day <= last]
            assert row.Sales == len(known)
            for rank, price in ((0.05, row.P05), (0.5, row.P50), (0.95, row.P95)):
                assert price in known
                assert sum(other < price for other in known) <= (rank + 0.01) * len(known)
                assert sum(other <= price for other in known) >= (rank - 0.01) * len(known)
    stored = os.path.join(tmp_path, "days")
    first = catalog.price_quantiles_by_period(spark, data_folder("sf0.001"), summaries=stored).count()
    assert catalog.price_quantiles_by_period(spark, "no such folder", summaries=stored).count() == first > 0
