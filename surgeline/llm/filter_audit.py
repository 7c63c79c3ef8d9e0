"""How document filters interact: what each removes in every possible order.

Filters are named by single letters. Every text is read once and reduced to the
letters of the filters that it fails and a digest of the whole text. Repeated
texts are found in two steps:

1. Each digest sets two counters of a counting Bloom filter of fixed size. Tasks
   count on their own rows and the counts are added up. A text with a counter
   below two is certainly unique.
2. Only the others are shuffled by digest, for the smallest id of each text.

Documents with the same failures then count as one group, so every order of the
filters is worked out from at most 2 ** filters numbers for each part.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.session import cut_lineage

#: Longs of the counting Bloom filter that holds the counters of two and more, 64
#: counters each. This bounds what is broadcast to about 16 MB. In a corpus that
#: fills it, more texts go through the second step, with the same result.
FILTER_WORDS = 1 << 19


def text_filters(text: Column) -> dict[str, Column]:
    """The usual failures of a text: A under 100 words, B under 80 % distinct words,
    C over 10 % capital letters, D any of the characters ``#$%&*|``.

    Words are runs without white space; ``text`` must not be null.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(docs: DataFrame, labels: DataFrame, filters=text_filters, repeats: str = "E",
                        part: str = "lang") -> DataFrame:
    """One row for each value of ``part``, order of the filters and step in it.

    ``docs`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic.
    ``filters`` gives the failure condition of each letter for a text column, and
    ``repeats`` is the letter of one more filter: the text of a smaller doc_id is the
    same. Counts of documents: ``kept`` after the step, ``removed`` in it, ``redundant``
    fail its filter but were removed before, ``unique_fails`` fail no other filter,
    ``good_lost`` and ``toxic_lost`` are removed in the step and labelled quality 1 or
    toxic 1. ``shapley`` is what the step's filter removes, summed over all orders.

    Null texts count as empty, and null parts as the empty string. A row without an id
    is no repeat of another and has no labels. Rows that share id and text are no repeats of each other.
    A document with several labels counts as good or toxic if one says so. Other
    columns are ignored. Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    failures = filters(text)
    letters = "".join(failures) + repeats
    facts = cut_lineage(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.concat(*[F.when(fails, F.lit(letter)).otherwise("") for letter, fails in failures.items()]).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest")))
    known = (labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"),
                           F.lit(None).cast("binary").alias("digest"))
             .unionByName(_first_of_repeats(facts).withColumns({"good": F.lit(False), "toxic": F.lit(False)}))
             .where("doc_id is not null").groupBy("doc_id")
             .agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"), F.collect_set("digest").alias("first_of")))
    repeated = F.col("possible") & F.col("doc_id").isNotNull() & ~F.coalesce(
        F.array_contains("first_of", F.col("digest")), F.lit(False))
    groups = (_possible_repeats(facts).join(known, "doc_id", "left")
              .withColumn("failed", F.concat("failed", F.when(repeated, F.lit(repeats)).otherwise("")))
              .groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"),
                                             F.count_if("toxic").alias("toxic")))
    return _every_order(cut_lineage(groups), letters)


def _slots(digest: str) -> tuple[Column, Column]:
    """The long of a digest in the filter and its two counters there."""
    h = F.xxhash64(digest)
    places = F.array_distinct(F.array(F.shiftrightunsigned(h, 58), F.shiftrightunsigned(h, 52).bitwiseAND(F.lit(63))))
    return F.pmod(h, F.lit(FILTER_WORDS)), places.cast("array<int>")


def _possible_repeats(facts: DataFrame) -> DataFrame:
    """``facts`` with ``possible``: false for digests that certainly occur once."""
    word, places = _slots("digest")
    counted = facts.select(word.alias("word"), F.explode(places).alias("place")).groupBy("word", "place").count()
    twice = (counted.where("count > 1").groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("twice")))
    own = F.aggregate(places, F.lit(0).cast("long"), lambda bits, place: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), place)))
    return (facts.withColumns({"word": word, "own": own}).join(F.broadcast(twice), "word", "left")
            .withColumn("possible", F.coalesce(F.col("twice").bitwiseAND(F.col("own")) == F.col("own"), F.lit(False)))
            .drop("word", "own", "twice"))


def _first_of_repeats(facts: DataFrame) -> DataFrame:
    """(doc_id, digest): the smallest id of each text that may be repeated."""
    return (_possible_repeats(facts).where("possible").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id", "digest"))


def _every_order(groups: DataFrame, letters: str) -> DataFrame:
    """Counts for each order and step from groups (part, failed, n, good, toxic)."""
    orders = F.array(*[F.lit("".join(p)) for p in permutations(letters)])
    steps = (groups.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)")))
    fails = F.contains("failed", "letter")
    before = F.expr("translate(earlier, failed, '') <> earlier")
    here = fails & ~before

    def total(condition: Column, amount: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0)).cast("long")

    share = F.lit(factorial(len(letters))) / F.length("failed")  # the orders in which a failed filter comes first
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~before).alias("kept"), total(here).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"), total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"))
