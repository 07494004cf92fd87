from decimal import Decimal

from pyspark.sql import functions as F

from rowaudit.functions.rules import MALFORMED_EMAIL, sales_rules
from rowaudit.operators.audit import classify, label_tiers, split
from rowaudit.operators import checks
from rowaudit.plans import reports
from tests.rows import EDGE_CASES, EMAIL_CASES, edge_rows, raw_frame, raw_row


def test_edge_rows_in_order(spark):
    rows = edge_rows()
    df = raw_frame(spark, rows).coalesce(1)
    verdicts = [r["Rejection_Reason"] for r in classify(df).collect()]
    assert verdicts == [v for _, v in EDGE_CASES]


def test_split_keeps_every_row_and_revenue(spark):
    df = classify(raw_frame(spark, edge_rows()))
    clean, quarantine = split(df)
    assert clean.count() == 5 and quarantine.count() == 15
    assert "Rejection_Reason" not in clean.columns
    rev = {r["Data_Tier"]: r["Total_Financial_Value"] for r in reports.revenue_by_tier(clean, quarantine).collect()}
    assert rev[reports.GOLD_TIER_LABEL] == Decimal("60.00")
    assert rev[reports.BLOCKED_TIER_LABEL] == Decimal("115.01")


def test_resplitting_clean_rows_keeps_them_clean(spark):
    clean, _ = split(classify(raw_frame(spark, edge_rows())))
    again = label_tiers(classify(clean))
    assert again.where(F.col("Tier") != "clean").count() == 0


def test_classify_refuses_audited_input(spark):
    df = classify(raw_frame(spark, edge_rows()))
    try:
        classify(df)
    except ValueError as e:
        assert "Rejection_Reason" in str(e)
    else:
        raise AssertionError("expected a refusal")


def test_email_rule(spark):
    rows = [raw_row(Transaction_ID=i, Customer_Email=e) for i, (e, _) in enumerate(EMAIL_CASES)]
    df = raw_frame(spark, rows)
    rule = checks.rule_named(MALFORMED_EMAIL)
    failing = {r["Transaction_ID"] for r in checks.failing(df, rule).collect()}
    for i, (value, valid) in enumerate(EMAIL_CASES):
        assert (i not in failing) == valid, repr(value)


def test_single_rules_ignore_nulls_except_email(spark):
    df = raw_frame(spark, [raw_row(Quantity=None, Unit_Price=None, Customer_Email=None)])
    labels = [r.label for r in sales_rules()]
    hits = {label: checks.failing(df, checks.rule_named(label)).count() for label in labels}
    assert hits == {"Missing/Null Values": 1, "Invalid Quantity": 0, "Invalid Price": 0, "Malformed Email": 1}


def test_rule_matrix_and_combinations(spark):
    df = raw_frame(spark, edge_rows())
    matrix = {r["Rejection_Reason"]: r for r in checks.rule_failure_matrix(df).collect()}
    assert sum(r["Assigned"] for r in matrix.values()) == 15
    for r in matrix.values():
        assert r["Assigned"] <= r["Failing_Alone"]
    combos = checks.rule_combination_counts(df).collect()
    assert sum(r["Rows"] for r in combos) == 15
    for r in combos:
        assert r["Assigned_Reason"] == r["Failed_Rules"][0]


def test_missing_by_column_counts_each_column(spark):
    df = raw_frame(
        spark,
        [raw_row(Product_Name=None, Quantity=None), raw_row(Product_Name=""), raw_row(Customer_Email=""),
         raw_row(Product_Name="   ")],
    )
    got = {r["Column_Name"]: (r["Null_Rows"], r["Empty_Rows"]) for r in checks.missing_by_column(df).collect()}
    assert got["Product_Name"] == (1, 1)
    assert got["Quantity"] == (1, 0)
    assert got["Customer_Email"] == (0, 1)
    assert got["Transaction_ID"] == (0, 0)


def test_rule_predicates_are_never_null(spark):
    nulls = {c: None for c in ["Transaction_ID", "Product_Name", "Quantity", "Unit_Price", "Customer_Email",
                               "Transaction_Date"]}
    df = raw_frame(spark, [raw_row(**nulls), raw_row(), raw_row(Product_Name="", Quantity=0, Unit_Price=Decimal("-1"))])
    values = df.select(*[r.fails.alias(f"r{i}") for i, r in enumerate(sales_rules())]).collect()
    assert all(v is not None for row in values for v in row)


def test_repeated_rows_survive_hash_collisions(spark):
    from rowaudit.operators.checks import repeated_tier_rows
    from tests.rows import clean_frame, clean_row, quarantine_frame

    # Swapped nulls hash alike; they are still different rows.
    rows = [
        clean_row(1, Product_Name=None, Customer_Email="x@y.co"),
        clean_row(2, Product_Name="x@y.co", Customer_Email=None),
        clean_row(3), clean_row(4), clean_row(5),
    ]
    got = repeated_tier_rows(clean_frame(spark, rows), quarantine_frame(spark, [])).collect()
    assert [(r["Copies"], r["First_Row_ID"], r["Last_Row_ID"]) for r in got] == [(3, 3, 5)]
