"""Topic positions that a stream has already handled, one bit for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.functions import offsets
from surgeline.sources.sinks import KeyedTable

#: Blocks of 32,768 offsets in one folder of the table.
BLOCKS_PER_FOLDER = 256


class SeenPositions:
    """A table of bitmaps over the offsets of each topic partition.

    A block of 32,768 offsets takes 4 KB, so a topic of a billion messages takes
    120 MB, and a batch reads and writes only the blocks that its offsets fall in.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["partition", "block"], partition_by=["folder"])

    @staticmethod
    def _placed(messages: DataFrame) -> DataFrame:
        block = offsets.block(F.col("offset"))
        return messages.withColumns({"block": block, "bit": offsets.bit(F.col("offset")),
                                     "folder": F.floor(block / BLOCKS_PER_FOLDER)})

    def first_deliveries(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages whose position no earlier batch held."""
        placed = self._placed(messages)
        stored = self.table.read_touched(placed)
        if stored is None:
            return messages
        seen = stored.select("partition", "block", F.when(F.col("batch") == batch_id, F.col("before_bits"))
                             .otherwise(F.col("bits")).alias("seen"))
        return (placed.join(seen, ["partition", "block"], "left").where(~offsets.is_set("seen", "bit"))
                .select(*messages.columns))

    def remember(self, messages: DataFrame, batch_id: int) -> None:
        bits = self._placed(messages).groupBy("partition", "block", "folder").agg(
            F.bitmap_construct_agg("bit").alias("bits"))
        self.table.accumulate(bits, batch_id, {"bits": "bitmap_or_agg"})
