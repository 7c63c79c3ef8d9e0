"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each node in ``links`` (a, b); component is the
    smallest node reachable.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each step is an aggregate and a join, so a node with very many links is
    never gathered in one task, and the number of rounds grows with the
    logarithm of the longest path. Links with a null end or to the node itself
    are ignored; an empty table gives an empty result.
    """
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    pairs, state = _settled(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs, now = _settled(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        if now == state:
            break
        state = now
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    pairs = cut_lineage(pairs)
    return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
