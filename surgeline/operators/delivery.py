"""Which messages of a topic a consumer has received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions import offsets

POSITION = ["partition", "offset"]


def delivered_positions(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per topic position with ``received`` and a digest of the value.

    Receipts become bitmaps of 32,768 offsets, combined on the map side, so the topic
    is shuffled once, by partition and block. ``earlier`` is the number of received
    positions before this one in its partition: counted inside each block, plus
    the sum of the blocks before. All missing positions between two received ones
    have the same number.
    """
    spot = {"block": offsets.block(F.col("offset")), "bit": offsets.bit(F.col("offset"))}
    known = (receipts.select(*POSITION).withColumns(spot).groupBy("partition", "block")
             .agg(F.bitmap_construct_agg("bit").alias("bits")))
    value = F.coalesce(F.sha2("value", 256), F.lit(""))
    rows = (raw.select(*POSITION, "timestamp", "key", value.alias("digest")).withColumns(spot)
            .repartition("partition", "block").join(known, ["partition", "block"], "left")
            .withColumn("received", offsets.is_set("bits", "bit")).drop("bits", "bit"))
    inside = Window.partitionBy("partition", "block")
    copy = Window.partitionBy("partition", "block", "offset").orderBy("timestamp")
    rows = (rows.withColumn("copy", F.row_number().over(copy)).where("copy = 1").drop("copy")
            .withColumn("in_block", F.count_if("received").over(inside.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0))))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("partition", "block").agg(F.count_if("received").alias("n"))
              .select("partition", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("blocks_before")))
    return (rows.join(blocks, ["partition", "block"]).withColumn("earlier", F.col("in_block") + F.col("blocks_before"))
            .drop("in_block", "blocks_before", "block"))


def missing_messages(positions: DataFrame) -> DataFrame:
    """The positions without a receipt. ``lost`` says that no copy of the message was
    received either: a message of the same partition with equal key, value and timestamp."""
    same = ["partition", "timestamp", "key", "digest"]
    missing = positions.where("not received")
    arrived = positions.where("received").select(*same).distinct().withColumn("arrived", F.lit(True))
    return (missing.join(arrived, same, "left").select(*POSITION, "timestamp", "earlier", F.col("arrived").isNull().alias("lost")))


def missing_ranges(missing: DataFrame) -> DataFrame:
    """One row for each run of missing positions that no received one interrupts."""
    return missing.groupBy("partition", "earlier").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("n_missing"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count_if("lost").alias("n_lost")).drop("earlier")
