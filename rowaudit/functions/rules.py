"""The validation rules.

A rule pairs a rejection label with a boolean Column that is true when a row
fails it and never null. Rules are evaluated in list order; a row takes the
label of the first rule it fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowaudit.sources.schemas import SALES_COLUMNS

# Rejection labels of the four sales rules, in priority order.
MISSING_VALUES = "Missing/Null Values"
INVALID_QUANTITY = "Invalid Quantity"
INVALID_PRICE = "Invalid Price"
MALFORMED_EMAIL = "Malformed Email"
SALES_LABELS = (MISSING_VALUES, INVALID_QUANTITY, INVALID_PRICE, MALFORMED_EMAIL)

# An address is local@host.suffix: local part and host are one or more letters
# or digits of any script, '_', '.' or '-'; the suffix is letters, digits or
# '_'; one final line feed is tolerated. \z anchors at the very end, because
# Java's $ would also accept a final \r or \r\n.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?\z"


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` is true (never null) when a row breaks it."""

    label: str
    fails: Column


def any_missing(columns: Iterable[str], non_empty: Iterable[str] = ()) -> Column:
    """True when any column is null or a ``non_empty`` column is exactly ''.

    A value made only of spaces is not empty.
    """
    checks = [F.col(c).isNull() for c in columns]
    checks += [F.col(c).isNotNull() & (F.col(c) == F.lit("")) for c in non_empty]
    return reduce(lambda a, b: a | b, checks)


def not_positive(column: str) -> Column:
    """True when the value is zero or below; null does not fail.

    Written as ``IS NOT NULL AND <= 0``, which is never null and, unlike a
    coalesce, can be pushed into the Parquet reader as a filter.
    """
    return F.col(column).isNotNull() & (F.col(column) <= 0)


def negative(column: str) -> Column:
    """True when the value is below zero; zero and null do not fail."""
    return F.col(column).isNotNull() & (F.col(column) < 0)


def not_matching(column: str, pattern: str) -> Column:
    """True when the whole value does not match ``pattern``; null fails."""
    return F.col(column).isNull() | ~F.col(column).rlike(pattern)


def sales_rules() -> list[Rule]:
    """The four sales rules in priority order."""
    return [
        Rule(MISSING_VALUES, any_missing(SALES_COLUMNS, non_empty=("Product_Name",))),
        Rule(INVALID_QUANTITY, not_positive("Quantity")),
        Rule(INVALID_PRICE, negative("Unit_Price")),
        Rule(MALFORMED_EMAIL, not_matching("Customer_Email", EMAIL_PATTERN)),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Label of the first failing rule, or null when every rule passes.

    A CASE WHEN chain, so later rules (the regex) run only for rows that
    passed the earlier ones.
    """
    if not rules:
        return F.lit(None).cast("string")
    chain = F.when(rules[0].fails, F.lit(rules[0].label))
    for rule in rules[1:]:
        chain = chain.when(rule.fails, F.lit(rule.label))
    return chain


def rule_order(reason: Column, rules: Sequence[Rule]) -> Column:
    """Position (1-based) of a label in the rule list; unknown labels sort last."""
    chain = F.when(reason == F.lit(rules[0].label), F.lit(1))
    for i, rule in enumerate(rules[1:], start=2):
        chain = chain.when(reason == F.lit(rule.label), F.lit(i))
    return chain.otherwise(F.lit(len(rules) + 1))
