"""A bit filter over ids that spares most rows a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. At most 2 ** 18 longs are broadcast, whatever the table's size.
FILTER_BITS = 1 << 24


def with_probable(docs: DataFrame, ids: DataFrame, flag: str, column: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``flag``: true for each row whose id is in ``ids``, and for
    a few others. Null ids count as one more id."""
    def place(df: DataFrame) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(df[column]), F.lit(FILTER_BITS))
        return F.floor(slot / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))

    word, bit = place(ids)
    bits = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = place(docs)
    return (docs.withColumns({"_word": word, "_own": bit}).join(F.broadcast(bits), "_word", "left")
            .withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(F.col("_own")) != 0, F.lit(False)))
            .drop("_word", "_own", "_bits"))
