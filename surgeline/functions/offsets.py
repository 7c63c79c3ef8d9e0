"""Topic offsets as bitmaps: blocks of 32,768 offsets with one bit each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block(offset: Column) -> Column:
    return F.bitmap_bucket_number(offset + 1)  # bitmaps count from one


def bit(offset: Column) -> Column:
    """The place of an offset in the bitmap of its block."""
    return F.bitmap_bit_position(offset + 1)


def is_set(bitmap: str, place: str) -> Column:
    """Whether the column ``bitmap`` has the bit that the column ``place`` names; false for NULL."""
    byte = f"cast(conv(hex(substring({bitmap}, cast({place} div 8 + 1 as int), 1)), 16, 10) as int)"
    return F.coalesce(F.expr(f"{byte} & shiftleft(1, cast({place} % 8 as int)) <> 0"), F.lit(False))
