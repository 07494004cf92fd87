"""Classify rows by the first rule they fail and route them to a tier."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.functions.rules import Rule, first_failure, sales_rules
from rowaudit.sources.schemas import TIER_CLEAN, TIER_QUARANTINE

REASON = "Rejection_Reason"


def classify(df: DataFrame, rules: Sequence[Rule] | None = None, reason: str = REASON) -> DataFrame:
    """Add ``reason``: the label of the first failing rule, null when all pass.

    A pure transform. Input that already carries ``reason`` is refused, since
    auditing an audited frame would silently mix old and new verdicts.
    """
    if reason in df.columns:
        raise ValueError(f"input already has a {reason!r} column; rename or drop it first")
    return df.withColumn(reason, first_failure(list(rules or sales_rules())))


def tier_of(reason: Column) -> Column:
    """'clean' when the verdict is null, 'quarantine' otherwise."""
    return F.when(reason.isNull(), F.lit(TIER_CLEAN)).otherwise(F.lit(TIER_QUARANTINE))


def label_tiers(df: DataFrame, reason: str = REASON, tier: str = "Tier") -> DataFrame:
    """Classified rows with a leading Tier column; every row kept, none repaired."""
    return df.select(tier_of(F.col(reason)).alias(tier), *df.columns)


def split(df: DataFrame, reason: str = REASON) -> tuple[DataFrame, DataFrame]:
    """Clean rows (reason dropped) and quarantined rows (reason kept).

    Split on the verdict's nullness, which partitions the rows exactly.
    """
    clean = df.where(F.col(reason).isNull()).drop(reason)
    quarantine = df.where(F.col(reason).isNotNull())
    return clean, quarantine


def timestamp_ntz(at: dt.datetime | str | Column) -> Column:
    """A zone-free timestamp literal, or the Column as given."""
    if isinstance(at, Column):
        return at.cast("timestamp_ntz")
    if isinstance(at, dt.datetime):
        at = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(at).cast("timestamp_ntz")


def stamp_processed_at(df: DataFrame, at: dt.datetime | str | Column, column: str = "Processed_At") -> DataFrame:
    """Add the run's processing time, one value for every row of the run."""
    return df.withColumn(column, timestamp_ntz(at))
