"""Newest earlier row: joining each row with what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(rows: DataFrame, source: DataFrame, key: str, time: str, source_time: str,
                  block: str = "hour") -> DataFrame:
    """``rows`` with a column ``newest``: the row of ``source`` with the same key and
    the greatest ``source_time`` at or before ``time``, as a struct.

    ``newest`` is NULL without such a row, or where the key or time is NULL. Every
    row gives exactly one output row. A key's rows are cut into blocks of time, so
    a key with a large share of the rows is spread over many tasks; what held at
    the start of a block comes from one row per key and block. ``source`` is read
    twice, so pass one that is cheap to read.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    row_type, source_type = rows.schema.simpleString(), source.schema.simpleString()
    asked = rows.where(usable).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_row"),
                                      F.lit(None).cast(source_type).alias("_source"))
    known = (source.where(F.col(key).isNotNull() & F.col(source_time).isNotNull())
             .select(F.col(key).alias("_key"), F.col(source_time).alias("_time"), F.lit(None).cast(row_type).alias("_row"),
                     F.struct("*").alias("_source")))
    events = asked.unionByName(known).withColumn("_block", F.date_trunc(block, "_time"))

    inside = (Window.partitionBy("_key", "_block").orderBy("_time", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = events.withColumn("_inside", F.last("_source", ignorenulls=True).over(inside)).where(F.col("_row").isNotNull())
    ends = events.groupBy("_key", "_block").agg(
        F.max_by("_source", F.when(F.col("_source").isNotNull(), F.col("_time"))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_key", "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    answered = (scanned.join(starts, ["_key", "_block"])
                .select("_row.*", F.coalesce("_inside", "_start").alias("newest")))
    return answered.unionByName(rows.where(~usable).withColumn("newest", F.lit(None).cast(source_type)))
