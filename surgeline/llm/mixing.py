"""Mixing sources of documents to target weights by systematic sampling.

Sources receive a share of all words by weight. Within a source the expected
copies of its documents are summed up; a random offset is added once, and a
document is emitted as often as its stretch of the sum crosses a whole number.
Documents stand in random but fixed order. Of a few random offsets, the one whose
words come closest to the target is used, which matters where a source holds few
documents or a few very long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surgeline.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: A source gives at most this many times its own words.
MOST_REPEATS = 3
#: Offsets tried for each source.
OFFSETS = 32
#: Rows of a source that may meet in one task of a join, as a power of two.
BLOCK_BITS = 12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``, 0 for the first row in the given order.

    Rows are dealt by range and numbered inside each partition; the sizes of the
    partitions, one row each, give the offsets. No task sees more than its range.
    """
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("part", F.spark_partition_id()).withColumn("rank", inside))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (dealt.groupBy("part").agg(F.count("*").alias("rows"))
               .select("part", F.coalesce(before, F.lit(0)).alias("before")))
    return dealt.join(F.broadcast(offsets), "part").withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sizes`` (source_key, source_size and others) with a column ``target``.

    Sources in order of their key take the weights in turn and share all words by
    weight. A target above ``MOST_REPEATS`` times its source stops there, and what
    is left over is shared again among the others until no target is above.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    plan = cut_lineage(ranked(sizes, F.col("source_key")).withColumns(
        {"weight": turn, "most": F.col("source_size") * MOST_REPEATS}))
    total, share, capped = None, 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(share)
        row = plan.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))),
                       F.count_if(full), F.sum("source_size")).first()
        total = row[3] or 0
        if row[2] == capped or not row[1]:
            break
        capped, share = row[2], (total - (row[0] or 0)) / row[1]
    target = F.least(F.col("weight") * F.lit(share), F.col("most").cast("double"))
    return plan.withColumn("target", target).drop("weight", "most", "rank")


def keyed(docs: DataFrame) -> DataFrame:
    """(doc, source_key, size, row_key) of documents with doc_id, source and text.

    A null source is a source of its own, after the others. Null texts count 0
    words. The row key stands for id, source and text.
    """
    source_key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    return docs.select(F.struct("*").alias("doc"), source_key.alias("source_key"), word_count("text").alias("size"),
                       F.xxhash64("doc_id", "source", "text").alias("row_key"))


def with_copies(rows: DataFrame, seed: int = 17) -> DataFrame:
    """``rows`` (source_key, size, row_key and others) with the size and target of
    their source and how many ``copies`` the mix takes. The same rows give the
    same mix on every run.

    Targets are joined by source and block of ranks, so that a large source is
    spread over many tasks.
    """
    places = ranked(rows, F.col("source_key"), F.col("row_key")).withColumn("block", F.shiftright("rank", BLOCK_BITS))
    blocks = F.sequence(F.shiftright("start", BLOCK_BITS), F.shiftright("stop", BLOCK_BITS))
    targets = cut_lineage(source_targets(places.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min("rank").alias("start"), F.max("rank").alias("stop"))))
    per_block = targets.withColumn("block", F.explode(blocks)).drop("stop")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("rank") - F.col("start")

    def copies(offset: Column) -> Column:
        return F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)

    offsets = F.transform(F.sequence(F.lit(0), F.lit(OFFSETS - 1)), lambda i: (random + i / OFFSETS) % 1.0)
    taken = (places.join(per_block, ["source_key", "block"]).select("source_key", "size", "target", F.posexplode(F.transform(offsets, copies)))
             .groupBy("source_key", "pos").agg(F.sum(F.col("col") * F.col("size")).alias("words"), F.first("target").alias("target")))
    best = taken.groupBy("source_key").agg(
        F.min(F.struct(F.abs(F.col("words") - F.col("target")), "pos"))["pos"].alias("pos"))
    return (places.join(per_block.join(best, "source_key"), ["source_key", "block"])
            .withColumn("copies", copies(F.get(offsets, F.col("pos")))).drop("rank", "start", "pos", "block"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words taken."""
    rows = keyed(docs.select("doc_id", "source", "text")).withColumn("doc_id", F.col("doc.doc_id")).drop("doc")
    return with_copies(rows).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it. Rows alike in
    id, source and text count as one in the plan and are taken equally often."""
    rows = keyed(docs)
    copies = with_copies(rows.select("source_key", "size", "row_key").dropDuplicates(["row_key"]))
    return (rows.join(copies.where("copies > 0").select("row_key", "copies"), "row_key")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*"))
