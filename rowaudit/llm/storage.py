"""Saved intermediate results, and joins with few of the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.session import saved

__all__ = ["narrowed", "saved", "unused"]

#: Rows of the bitmap that ``narrowed`` sends to every executor, of 64 bits each.
BITMAP_ROWS = 2**17


def unused(name: str, rows: DataFrame) -> str:
    """``name``, with underscores before it while ``rows`` has a column of that name."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def narrowed(rows: DataFrame, ids: DataFrame, id: str) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``ids``.

    A hashed bitmap of bounded size decides, so large columns of rows that a join
    would drop are not shuffled for it. The join itself must still follow: some
    other rows stay, and more of them the more ids there are.
    """
    slot, bit = f"pmod(xxhash64({id}), {BITMAP_ROWS})", f"cast(pmod(shiftright(xxhash64({id}), 40), 64) as int)"
    bits = ids.groupBy(F.expr(slot).alias("_slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_bits"))
    found = rows.join(F.broadcast(bits), F.expr(slot) == F.col("_slot"))
    return found.where(F.expr(f"getbit(_bits, {bit}) = 1")).drop("_slot", "_bits")
