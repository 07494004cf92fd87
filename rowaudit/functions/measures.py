"""Measures shared by the reports: money, percentages, latency and domains.

Money stays decimal end to end; percentages are computed in integers and
rounded half up once, so no intermediate rounding can move a boundary case.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_value() -> Column:
    """Quantity x Unit_Price, exact (decimal(29,2)); null if either is null."""
    return F.col("Quantity") * F.col("Unit_Price")


def abs_sale_value() -> Column:
    """Absolute value of each sale, taken per row before any sum."""
    return F.abs(sale_value())


def money(amount: Column) -> Column:
    """Round half up to cents as decimal(18,2)."""
    return amount.cast("decimal(18,2)")


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole, rounded half up to two places, as decimal(5,2).

    Null when ``whole`` is 0. Works for non-negative counts: the hundredths
    are floor((2 x part x 10000 + whole) / (2 x whole)), exact in integers.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = F.call_function("div", part * F.lit(20000) + whole, whole * F.lit(2))
    scaled = hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return F.when(whole > 0, scaled.cast("decimal(5,2)"))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end`` (wall clock).

    10:59 to 11:01 is 1; negative when ``end`` is earlier. Computed from day
    and hour fields, so no time zone or daylight-saving shift is involved.
    """
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * F.lit(24) + F.hour(end).cast("long") - F.hour(start).cast("long")


def email_domain(email: Column) -> Column:
    """Text after the first '@', case kept.

    Precisely: the last L - p characters, where L is the length without
    trailing spaces and p the position of the first '@' (0 if none), so an
    address without '@' yields itself. Null stays null.
    """
    length = F.length(F.rtrim(email))
    return F.right(email, length - F.instr(email, "@"))
