import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowaudit.functions.measures import hour_boundaries, percent
from rowaudit.plans import reports
from tests.rows import clean_frame, clean_row, quarantine_frame, quarantine_row


def _empty(spark):
    return clean_frame(spark, []), quarantine_frame(spark, [])


def test_both_tiers_empty(spark):
    clean, quarantine = _empty(spark)
    hs = reports.health_score(clean, quarantine).first()
    assert hs["Total_Processed"] == 0 and hs["Health_Score_Percentage"] is None
    summary = reports.health_summary(clean, quarantine).first()
    assert summary["Health_Score"] == 0.0 and summary["System_Status"] == "CRITICAL"
    assert summary["Loss_Percentage"] == 100.0 and summary["Active_Rules"] == 4


def test_quarantine_empty(spark):
    clean = clean_frame(spark, [clean_row(1)])
    quarantine = quarantine_frame(spark, [])
    rev = reports.revenue_by_tier(clean, quarantine).collect()
    assert [r["Data_Tier"] for r in rev] == [reports.GOLD_TIER_LABEL, reports.BLOCKED_TIER_LABEL]
    assert rev[0]["Total_Financial_Value"] == Decimal("10.00") and rev[1]["Total_Financial_Value"] is None
    assert reports.rejection_breakdown(quarantine).count() == 0
    assert reports.recoverable_revenue(quarantine).count() == 0
    assert reports.reason_frequencies(quarantine).count() == 0


def test_clean_empty_latency_is_one_row_of_nulls(spark):
    row = reports.processing_latency(clean_frame(spark, [])).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


@pytest.mark.parametrize(
    "clean_rows,total,status",
    [(9000, 10000, "OPTIMAL"), (8996, 10000, "DEGRADED"), (7000, 10000, "DEGRADED"), (6999, 10000, "CRITICAL")],
)
def test_status_thresholds(spark, clean_rows, total, status):
    df = spark.createDataFrame([(clean_rows, total)], "c long, t long")
    assert df.select(reports.status(F.col("c"), F.col("t"))).first()[0] == status


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0), (5, 5)], "p long, w long")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("1.01"), Decimal("33.33"), Decimal("66.67"), None, Decimal("100.00")]


def test_hour_boundaries(spark):
    rows = [
        (dt.datetime(2024, 1, 7, 10, 59), dt.datetime(2024, 1, 7, 11, 1), 1),
        (dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30), 1),
        (dt.datetime(2024, 1, 7, 11, 1), dt.datetime(2024, 1, 7, 10, 59), -1),
        (dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 1, 1, 0, 0), 1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(hour_boundaries(F.col("a"), F.col("b")).alias("h"), "want").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r["h"] == r["want"] for r in got)


@pytest.mark.parametrize("hours,mean", [([1, 2], 1), ([-1, -2], -1), ([3], 3)])
def test_latency_mean_truncates_toward_zero(spark, hours, mean):
    processed = dt.datetime(2024, 1, 8, 12, 0)
    rows = [
        clean_row(i, processed=processed, Transaction_Date=processed - dt.timedelta(hours=h))
        for i, h in enumerate(hours, start=1)
    ]
    got = reports.processing_latency(clean_frame(spark, rows)).first()
    assert got["Avg_Pipeline_Latency_Hours"] == mean
    assert got["Min_Latency_Hours"] == min(hours) and got["Max_Latency_Hours"] == max(hours)


def test_null_product_and_literal_name_stay_apart(spark):
    q = quarantine_frame(
        spark,
        [
            quarantine_row(1, "Missing/Null Values", Product_Name=None),
            quarantine_row(2, "Missing/Null Values", Product_Name="NULL_PRODUCT"),
        ],
    )
    got = reports.product_error_hotspots(q).collect()
    assert len(got) == 2 and {r["Product"] for r in got} == {"NULL_PRODUCT"}


def test_domain_counts_rows_not_customers(spark):
    c = clean_frame(spark, [clean_row(1, Customer_Email="x@d.example"), clean_row(2, Customer_Email="x@d.example")])
    got = reports.top_email_domains(c).first()
    assert got["Email_Domain"] == "d.example" and got["Customer_Count"] == 2


def test_domain_edge_values(spark):
    emails = ["a@b.co", "no-at-sign", "x@y.z  ", "@", "  ", None, "a@b@c.d"]
    df = spark.createDataFrame([(e,) for e in emails], "Customer_Email string")
    from rowaudit.functions.measures import email_domain

    got = [r[0] for r in df.select(email_domain(F.col("Customer_Email"))).collect()]
    # Trailing spaces are not counted in the length but stay in the text taken.
    assert got == ["b.co", "no-at-sign", "z  ", "", "", None, "b@c.d"]


def test_sunday_is_day_one(spark):
    q = quarantine_frame(spark, [quarantine_row(1, "Invalid Price", Transaction_Date=dt.datetime(2024, 1, 7, 9))])
    assert reports.errors_by_weekday(q).first()["Day_Of_Week"] == 1


def test_top_k_order_and_ties(spark):
    rows = [clean_row(i, Product_Name=f"P{i % 7}", Quantity=1 + i % 7) for i in range(1, 50)]
    got = reports.top_products(clean_frame(spark, rows)).collect()
    revenue = [r["Gross_Revenue"] for r in got]
    assert len(got) == 5 and revenue == sorted(revenue, reverse=True)


def test_folded_products_group_case_and_trailing_spaces(spark):
    rows = [
        clean_row(1, Product_Name="Hub"),
        clean_row(2, Product_Name="hub  "),
        clean_row(3, Product_Name=" Hub"),
        clean_row(4, Product_Name=None),
    ]
    got = {r["Product_Name"]: r["Total_Units_Sold"] for r in reports.top_products_folded(clean_frame(spark, rows)).collect()}
    assert got == {"Hub": 2, " Hub": 1, None: 1}


def test_customer_hotspot_ties_go_to_earlier_rule(spark):
    q = quarantine_frame(
        spark,
        [
            quarantine_row(1, "Malformed Email", Customer_Email="x"),
            quarantine_row(2, "Invalid Quantity", Customer_Email="x"),
            quarantine_row(3, "Invalid Price", Customer_Email=None),
        ],
    )
    got = {r["Customer_Email"]: (r["Quarantined_Rows"], r["Top_Reason"]) for r in reports.customer_error_hotspots(q).collect()}
    assert got == {"x": (2, "Invalid Quantity"), None: (1, "Invalid Price")}


def test_ordered_reports_keep_their_order(spark):
    q = quarantine_frame(
        spark,
        [quarantine_row(i, "Missing/Null Values", Transaction_Date=dt.datetime(2024, 1, 1 + i % 9)) for i in range(30)]
        + [quarantine_row(100, "Missing/Null Values", Transaction_Date=None)],
    )
    dates = [r["Transaction_Date"] for r in reports.missing_value_records(q).collect()]
    assert dates[-1] is None and dates[:-1] == sorted(dates[:-1], reverse=True)
    weekday = [r["Corrupted_Records_Count"] for r in reports.errors_by_weekday(q).collect()]
    assert weekday == sorted(weekday, reverse=True)
    blocked = [r["Blocked_Value"] for r in reports.top_blocked_transactions(q).collect()]
    assert blocked == sorted(blocked, reverse=True)


#: The numbers 0 to 24 out of order, so that neither the first nor the last rows are the right ones.
SHUFFLED = [i * 7 % 25 for i in range(25)]


def test_malformed_email_sample_takes_the_latest(spark):
    start = dt.datetime(2024, 1, 8)
    rows = [quarantine_row(n, "Malformed Email", start + dt.timedelta(minutes=n), Transaction_ID=n) for n in SHUFFLED]
    rows.append(quarantine_row(99, "Invalid Price", start + dt.timedelta(days=1), Transaction_ID=99))
    got = reports.malformed_email_sample(quarantine_frame(spark, rows)).collect()
    assert [r["Transaction_ID"] for r in got] == list(range(24, 14, -1))


def test_boundary_violations_take_the_lowest_price_then_quantity(spark):
    def row(n, reason, **changes):
        values = {"Unit_Price": Decimal(n // 5), "Quantity": n % 5 - 5} | changes
        return quarantine_row(n, reason, Transaction_ID=n, **values)

    rows = [row(n, ("Invalid Quantity", "Invalid Price")[n % 2]) for n in SHUFFLED]
    rows += [row(98, "Malformed Email", Unit_Price=Decimal(-9)), row(99, "Invalid Quantity", Unit_Price=None)]
    got = reports.boundary_violations(quarantine_frame(spark, rows)).collect()
    assert [r["Transaction_ID"] for r in got] == [99, *range(9)]


def test_top_blocked_transactions_take_the_largest_value_of_either_sign(spark):
    rows = [quarantine_row(n, "Invalid Quantity", Transaction_ID=n, Quantity=n * (-1) ** n) for n in SHUFFLED]
    rows.append(quarantine_row(99, "Missing/Null Values", Transaction_ID=99, Quantity=None))
    got = reports.top_blocked_transactions(quarantine_frame(spark, rows)).collect()
    assert [(r["Transaction_ID"], r["Blocked_Value"]) for r in got] == [(n, Decimal(10 * n)) for n in range(24, 14, -1)]


def test_sampled_health_is_repeatable_and_close(spark):
    from tests.conftest import data_folder
    from rowaudit.sources.tables import SalesTables

    t = SalesTables(spark, data_folder("sf0.1"))
    a = reports.sampled_health_estimate(t.clean(), t.quarantine(), fraction=0.1, seed=7).first()
    b = reports.sampled_health_estimate(t.clean().repartition(5), t.quarantine(), fraction=0.1, seed=7).first()
    assert a == b and a["Sample_Rows"] >= 10000
    exact = reports.health_summary(t.clean(), t.quarantine()).first()["Health_Score"]
    assert abs(a["Estimated_Health_Score"] - exact) <= 1.5


def test_approximate_distinct_within_five_percent(spark):
    from tests.conftest import data_folder
    from rowaudit.functions.measures import email_domain
    from rowaudit.sources.tables import SalesTables

    clean = SalesTables(spark, data_folder("sf0.1")).clean()
    approx = {r["Email_Domain"]: r["Approx_Customers"] for r in reports.approx_distinct_customers_by_domain(clean).collect()}
    exact = {
        r[0]: r[1]
        for r in clean.groupBy(email_domain(F.col("Customer_Email")))
        .agg(F.count_distinct("Customer_Email"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_latency_quantiles_within_one_percent_of_rank(spark):
    from tests.conftest import data_folder
    from rowaudit.sources.tables import SalesTables

    clean = SalesTables(spark, data_folder("sf0.1")).clean()
    got = reports.approx_latency_quantiles(clean).first()
    h = sorted(
        r[0]
        for r in clean.select(hour_boundaries(F.col("Transaction_Date"), F.col("Processed_At")))
        .where(F.col("Transaction_Date").isNotNull())
        .collect()
    )
    n = len(h)
    assert got["N"] == n
    for q, name in [(0.5, "P50_Hours"), (0.9, "P90_Hours"), (0.99, "P99_Hours")]:
        lo = h.index(got[name])
        hi = n - 1 - h[::-1].index(got[name])
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, name
        assert got[name] == h[int(q * n)], name


def test_latency_quantiles_of_nothing(spark):
    got = reports.approx_latency_quantiles(clean_frame(spark, [clean_row(1, Transaction_Date=None)])).first()
    assert got["N"] == 0 and got["P50_Hours"] is None and got["P99_Hours"] is None


def test_distinct_customers_of_null_addresses(spark):
    rows = [clean_row(1, Customer_Email=None), clean_row(2, Customer_Email="a@b.co"), clean_row(3, Customer_Email="a@b.co")]
    got = {r["Email_Domain"]: (r["Approx_Customers"], r["Exact_Rows"]) for r in
           reports.approx_distinct_customers_by_domain(clean_frame(spark, rows)).collect()}
    assert got == {None: (0.0, 1), "b.co": (1.0, 2)}


def test_folded_hotspots_and_domains(spark):
    q = quarantine_frame(
        spark,
        [
            quarantine_row(1, "Invalid Price", Product_Name="Hub"),
            quarantine_row(2, "Invalid Price", Product_Name="HUB "),
            quarantine_row(3, "Invalid Price", Product_Name="Dock"),
        ],
    )
    exact = {(r["Product"], r["Total_Errors"]) for r in reports.product_error_hotspots(q).collect()}
    assert exact == {("Hub", 1), ("HUB ", 1), ("Dock", 1)}
    folded = {(r["Product"], r["Total_Errors"]) for r in reports.product_error_hotspots(q, fold=True).collect()}
    assert folded == {("HUB ", 2), ("Dock", 1)}
    c = clean_frame(spark, [clean_row(1, Customer_Email="a@Shop.example"), clean_row(2, Customer_Email="b@shop.example")])
    assert reports.top_email_domains(c).count() == 2
    row = reports.top_email_domains(c, fold=True).first()
    assert (row["Email_Domain"], row["Customer_Count"], row["Total_Revenue_By_Domain"]) == ("Shop.example", 2, Decimal("20.00"))


def test_descending_reports_on_tables(spark):
    from tests.conftest import data_folder
    from rowaudit.sources.tables import SalesTables

    t = SalesTables(spark, data_folder("sf0.01"))
    counts = [r["Anomaly_Count"] for r in reports.rejection_breakdown(t.quarantine()).collect()]
    assert counts == sorted(counts, reverse=True)
    freq = [r["Frequency"] for r in reports.reason_frequencies(t.quarantine()).collect()]
    assert freq == sorted(freq, reverse=True)
    days = [r["Processing_Date"] for r in reports.daily_volume(t.clean()).collect()]
    assert days == sorted(days, reverse=True)
    sample = [r["Processed_At"] for r in reports.malformed_email_sample(t.quarantine()).collect()]
    assert len(sample) == 10 and sample == sorted(sample, reverse=True)
    bounds = [(r["Unit_Price"], r["Quantity"]) for r in reports.boundary_violations(t.quarantine()).collect()]
    key = [(p is not None, p, q is not None, q) for p, q in bounds]
    assert len(bounds) == 10 and key == sorted(key)
