"""Small frames built by the tests. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rowaudit.sources.schemas import CLEAN_SALES, QUARANTINE_SALES, RAW_SALES

BASE = {
    "Transaction_ID": 1,
    "Product_Name": "Hub",
    "Quantity": 1,
    "Unit_Price": Decimal("10.00"),
    "Customer_Email": "a@b.co",
    "Transaction_Date": dt.datetime(2024, 1, 7, 10, 59),
    "Staged_At": dt.datetime(2024, 1, 7, 11, 30),
}


def raw_row(**changes) -> tuple:
    row = dict(BASE, **changes)
    return tuple(row[f] for f in RAW_SALES.fieldNames())


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SALES)


def clean_frame(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SALES)


def quarantine_frame(spark, rows):
    return spark.createDataFrame(rows, QUARANTINE_SALES)


def clean_row(clean_id, processed=dt.datetime(2024, 1, 8, 2, 0), **changes) -> tuple:
    row = dict(BASE, **changes)
    return (clean_id, *[row[c] for c in RAW_SALES.fieldNames()[:6]], processed)


def quarantine_row(qid, reason, processed=dt.datetime(2024, 1, 8, 2, 0), **changes) -> tuple:
    row = dict(BASE, **changes)
    return (qid, *[row[c] for c in RAW_SALES.fieldNames()[:6]], reason, processed)


# The rule edge cases: (changes from the base row, expected verdict).
EDGE_CASES = [
    ({"Quantity": 2}, None),
    ({"Unit_Price": Decimal("0.00")}, None),
    ({"Product_Name": " "}, None),
    ({"Product_Name": None}, "Missing/Null Values"),
    ({"Product_Name": ""}, "Missing/Null Values"),
    ({"Quantity": None}, "Missing/Null Values"),
    ({"Unit_Price": None}, "Missing/Null Values"),
    ({"Customer_Email": None}, "Missing/Null Values"),
    ({"Transaction_Date": None}, "Missing/Null Values"),
    ({"Transaction_ID": None}, "Missing/Null Values"),
    ({"Quantity": 0}, "Invalid Quantity"),
    ({"Quantity": -3}, "Invalid Quantity"),
    ({"Unit_Price": Decimal("-0.01")}, "Invalid Price"),
    ({"Customer_Email": "client_14_NO_DOMAIN.com"}, "Malformed Email"),
    ({"Customer_Email": ""}, "Malformed Email"),
    (
        {"Product_Name": None, "Quantity": -1, "Unit_Price": Decimal("-5.00"), "Customer_Email": "bad"},
        "Missing/Null Values",
    ),
    ({"Quantity": -1, "Unit_Price": Decimal("-5.00"), "Customer_Email": "bad"}, "Invalid Quantity"),
    ({"Unit_Price": Decimal("-5.00"), "Customer_Email": "bad"}, "Invalid Price"),
    ({"Quantity": 2, "Transaction_ID": 1}, None),
    ({"Transaction_Date": dt.datetime(2099, 1, 1)}, None),
]


def edge_rows():
    rows = []
    for i, (changes, _) in enumerate(EDGE_CASES, start=1):
        changes = dict(changes)
        changes.setdefault("Transaction_ID", i)
        rows.append(raw_row(**changes))
    return rows


# Address cases: (value, valid).
EMAIL_CASES = [
    ("a@b.co", True),
    ("A@B.CO", True),
    ("jos\xe9@b.co", True),
    ("a\xb2@b.co", True),
    ("..@...c", True),
    ("a@b.co\n", True),
    ("jose\u0301@b.co", False),
    ("a@b.co\r\n", False),
    ("a@b.co\r", False),
    ("a@b.co ", False),
    ("a+t@b.co", False),
    ("a@b", False),
    ("a@@b.co", False),
    ("a@b.c-d", False),
    ("", False),
]
