"""rowaudit: validate and audit sales tables with Spark.

Rows of a staging table are checked against an ordered list of rules and
routed to a clean tier or a quarantine tier that records the first rule each
row failed. Reports summarise the published tiers: health scores, rejection
breakdowns, validated and blocked revenue, latency, and rows worth review.
Everything is expressed as DataFrame transformations so that Spark can plan,
distribute and optimise it.
"""

from rowaudit.functions.rules import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
    Rule,
    sales_rules,
)
from rowaudit.operators.audit import classify, split, stamp_processed_at

__all__ = [
    "INVALID_PRICE",
    "INVALID_QUANTITY",
    "MALFORMED_EMAIL",
    "MISSING_VALUES",
    "Rule",
    "classify",
    "sales_rules",
    "split",
    "stamp_processed_at",
]
