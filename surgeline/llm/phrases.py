"""Collocations: phrases whose words occur together more often than chance has it.

Phrases are counted by dynamic itemset counting. The texts are cut into shards that
are scanned in a circle, and all lengths are counted in the same scans: a phrase
becomes active as soon as the phrases without its last and without its first word
have both reached the threshold, and stays active for one full circle, so that each
shard counts it once.

What has reached the threshold goes to the tasks as a bit set of fixed size. Two of
them decide whether a phrase is active: both parts are in the present one, and not
both in that of a circle ago. Since bits are only added, each phrase is counted in
every shard exactly once, whether the bit set is nearly empty or nearly full; a
fuller one only lets more rare phrases be counted too.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline import fs
from surgeline.llm.words import cut_long_rows, mix, word_blocks, word_rule
from surgeline.session import cut_lineage, scratch_path

#: Bytes that end a piece of text; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORDS = word_rule(b" \t" + PIECE_ENDS)
#: Bits of a set of frequent phrases (8 MB).
FILTER_BITS = 1 << 26
#: Bytes of text that a task hashes at once; their arrays take about 50 times as much.
SCANNED = 1 << 18
#: Phrases that a task collects before it hands on their counts.
HELD = 1 << 20
#: Counts that are handed on at once.
HANDED_ON = 1 << 16
#: One in so many texts is searched first for the words of the frequent phrases.
FIRST_LOOK = 16
#: Groups in which the candidates of a part are ranked first.
RANKED_APART = 64

_STEP = np.uint64(0xD6E8FEB86659FD93)
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_NONE = zlib.compress(bytes(FILTER_BITS // 8), 1)


def collocations(docs: DataFrame, part: str = "lang", longest: int = 5, threshold: int = 100, most: int = 2000,
                 shards: int = 2) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of each value of ``part``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and into
    words at blanks. With a occurrences of a phrase, n words in its part, and l and r
    occurrences of the two phrases it is cut into, its score is 1000 * a * n / (l * r),
    rounded down, for the cut that gives the lowest one. Phrases with fewer than
    ``threshold`` occurrences are left out, and those that never occur outside one longer phrase.

    Returns (``part``, rank, phrase, a, l, r, n, score). Null texts count as empty, a
    null part as ``und``. Repeated rows count as often as they occur. Without frequent
    phrases there are no rows. Other columns are ignored.
    """
    path = scratch_path(docs.sparkSession, "phrases")
    (docs.select(F.coalesce(F.col(part).cast("string"), F.lit("und")).alias("part"), "text",
                 F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard"))
     .where("text <> ''").write.partitionBy("shard").parquet(path))
    texts = docs.sparkSession.read.schema("part string, text string, shard int").parquet(path)
    counts, frequent = phrase_counts(texts, shards, longest, threshold)
    return _ranked(_described(texts, counts, frequent, longest), counts, most).withColumnRenamed("part", part)


def phrase_counts(texts: DataFrame, shards: int, longest: int, threshold: int) -> tuple[DataFrame, bytes]:
    """(phrase, n) of all phrases of up to ``longest`` words with n >= ``threshold``, and
    their bit set, from ``texts`` (part, text, shard). ``phrase`` is a hash of the part
    and the words; that of a part alone counts all its words."""
    spark, folder = texts.sparkSession, scratch_path(texts.sparkSession, "phrase_counts")
    known, active = [_NONE], None
    for step in count():
        now, before = known[step], known[step - shards] if step >= shards else _NONE
        if step >= shards and now == before:
            break
        found = (texts.where(F.col("shard") == step % shards)
                 .mapInArrow(_active_phrases(now, before, step < shards, longest), "phrase long, n long")
                 .withColumn("since", F.lit(step)))
        if active is not None:
            found = found.unionByName(active.where(F.col("since") > step - shards))
        found.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since")).write.parquet(f"{folder}/{step}")
        if step:
            fs.delete_own(spark, f"{folder}/{step - 1}")
        active = spark.read.parquet(f"{folder}/{step}")
        reached = active.where(F.col("n") >= threshold)
        finished = F.col("since") == step - shards + 1
        reached.where(finished).select("phrase", "n").write.parquet(f"{folder}/counts/step={step}")
        known.append(_with_bits(now, reached))
    reached.where(F.col("since") > step - shards).select("phrase", "n").write.parquet(f"{folder}/counts/step={step}")
    return spark.read.parquet(f"{folder}/counts").select("phrase", "n"), known[-1]


def _with_bits(known: bytes, phrases: DataFrame) -> bytes:
    """The compressed bit set ``known`` with the bits of more phrases."""
    slot = F.pmod("phrase", F.lit(FILTER_BITS)) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = _bits(known).copy()
    for bucket, bits in rows:
        out[(bucket - 1) * len(bits):bucket * len(bits)] |= np.frombuffer(bits, np.uint8)
    return zlib.compress(out.tobytes(), 1)


def _bits(known: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(known, bufsize=FILTER_BITS // 8), np.uint8)


def _within(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slot = (phrases & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 != 0


@dataclass(frozen=True)
class _Phrases:
    """The phrases of a block of texts. ``hashes[k][i]`` stands for the k + 1 words from
    word i on, and ``whole[k][i]`` says whether they lie in one piece; ``part`` has
    the hash of each word's part."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    part: np.ndarray
    hashes: list[np.ndarray]
    whole: list[np.ndarray]


def _part_hashes(parts: pa.Array) -> np.ndarray:
    coded = parts.dictionary_encode()
    known = [int.from_bytes(hashlib.blake2b(p.encode(), digest_size=8).digest(), "little") for p in coded.dictionary.to_pylist()]
    return np.array(known, np.uint64)[coded.indices.to_numpy()]


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[_Phrases]:
    texts, rows = cut_long_rows(batch.column("text"), _ENDS, SCANNED)
    parts = _part_hashes(batch.column("part"))
    for block in word_blocks(texts, WORDS, SCANNED):
        if not len(block.hash):
            continue
        text = np.repeat(np.arange(len(block.offset) - 1), np.diff(block.offset))
        row = rows[block.first + text]
        ends = np.cumsum(_ENDS[block.data])
        joined = (text[1:] == text[:-1]) & (ends[block.start[1:] - 1] == ends[block.end[:-1] - 1])
        part = parts[row]
        hashes, whole = [mix(block.hash + part)], [np.ones(len(part), bool)]
        for k in range(1, longest):
            hashes.append(mix(hashes[-1][:-1] * _STEP + block.hash[k:]))
            whole.append(whole[-1][:-1] & joined[k - 1:])
        yield _Phrases(block.data, block.start, block.end, row, part, hashes, whole)


def _active_phrases(now: bytes, before: bytes, first_circle: bool, longest: int):
    """Counts of the active phrases; single words are active in the first circle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        reached, done = _bits(now), _bits(before)
        for batch in batches:
            for p in _phrases(batch, longest):
                earlier = len(held)
                if first_circle:
                    held += [p.part, p.hashes[0]]
                for k in range(1, longest):
                    shorter = p.hashes[k - 1]
                    ready = _within(reached, shorter)
                    if not ready.any():
                        break
                    gone = _within(done, shorter)
                    active = ready[:-1] & ready[1:] & ~(gone[:-1] & gone[1:]) & p.whole[k]
                    held.append(p.hashes[k][active])
                size += sum(map(len, held[earlier:]))
                if size > HELD:
                    yield from _tally(held)
                    size = 0
        if size:
            yield from _tally(held)
    return run


def _tally(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The counts of the phrases in ``held``, which is emptied."""
    phrases = np.concatenate(held)
    held.clear()
    phrases.sort()
    new = np.ones(len(phrases), bool)
    new[1:] = phrases[1:] != phrases[:-1]
    bounds = np.append(np.flatnonzero(new), len(phrases))
    for i in range(0, len(bounds) - 1, HANDED_ON):
        some = bounds[i:i + HANDED_ON + 1]
        yield pa.RecordBatch.from_arrays([pa.array(phrases[some[:-1]].view(np.int64)), pa.array(np.diff(some))], ["phrase", "n"])


def _described(texts: DataFrame, counts: DataFrame, frequent: bytes, longest: int) -> DataFrame:
    """(phrase, part, part_id, text, a, cuts) of each frequent phrase of two or more words.

    A small part of the texts holds most frequent phrases. The others are then scanned
    for the rest only, so that few phrases are handed on by more than one task.
    """
    few = F.pmod(F.xxhash64("text", F.lit(0)), F.lit(FIRST_LOOK)) == 0

    def described(some: DataFrame, wanted: bytes) -> DataFrame:
        found = some.mapInArrow(_spelled(frequent, wanted, longest), "phrase long, part string, part_id long, text string, "
                                "heads array<long>, tails array<long>")
        row = F.struct("part", "part_id", "text", F.arrays_zip("heads", "tails").alias("cuts"))
        return found.groupBy("phrase").agg(F.first(row).alias("p")).join(counts, "phrase").select(
            "phrase", "p.*", F.col("n").alias("a"))

    first = cut_lineage(described(texts.where(few), frequent))
    left = counts.join(first, "phrase", "left_anti")
    rest = described(texts.where(~few), _with_bits(_NONE, left)).join(first, "phrase", "left_anti")
    return cut_lineage(first.unionByName(rest))


def _spelled(frequent: bytes, wanted: bytes, longest: int):
    """Each wanted phrase once per task, with its words and the two phrases that each
    cut leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, reached, asked = np.empty(0, np.uint64), _bits(frequent), _bits(wanted)
        for batch in batches:
            parts = batch.column("part")
            for p in _phrases(batch, longest):
                known = [_within(reached, h) for h in p.hashes[:-1]]
                rows, fresh = [], []
                for k in range(1, longest):
                    at = np.flatnonzero(_within(asked, p.hashes[k]) & known[k - 1][:-1] & known[k - 1][1:] & p.whole[k])
                    phrase, first = np.unique(p.hashes[k][at], return_index=True)
                    new = ~np.isin(phrase, seen)
                    fresh.append(phrase[new])
                    signed = [h.view(np.int64) for h in p.hashes]
                    for i in at[first[new]].tolist():
                        words = [p.data[p.start[w]:p.end[w]].tobytes().lower() for w in range(i, i + k + 1)]
                        rows.append((int(signed[k][i]), parts[int(p.row[i])].as_py(), int(p.part[i].view(np.int64)),
                                     b" ".join(words).decode(), [int(signed[c][i]) for c in range(k)],
                                     [int(signed[k - 1 - c][i + c + 1]) for c in range(k)]))
                if rows:
                    seen = np.union1d(seen, np.concatenate(fresh))
                    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     ["phrase", "part", "part_id", "text", "heads", "tails"])
    return run


def _ranked(phrases: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """Score the phrases, leave out those inside an equally frequent longer one, and rank."""
    def named(id_name: str, n_name: str) -> DataFrame:
        return counts.select(F.col("phrase").alias(id_name), F.col("n").alias(n_name))

    cuts = phrases.select("phrase", "part_id", "a", F.posexplode("cuts").alias("k", "cut"), F.size("cuts").alias("size"))
    longer = cuts.select("a", F.explode(F.array(F.when(F.expr("k = size - 1"), F.col("cut.heads")),
                                                F.when(F.expr("k = 0"), F.col("cut.tails")))).alias("phrase"))
    inside = longer.where("phrase is not null").groupBy("phrase").agg(F.max("a").alias("a_longer"))
    score = F.expr("(1000BD * cast(a as decimal(18, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.select("phrase", "part_id", "a", "k", F.col("cut.heads").alias("head"), F.col("cut.tails").alias("tail"))
              .join(named("head", "l"), "head").join(named("tail", "r"), "tail").join(named("part_id", "n"), "part_id")
              .withColumn("score", score).groupBy("phrase")
              .agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("s")))
    rows = (phrases.join(inside, "phrase", "left").where("a_longer is null or a_longer < a").join(scored, "phrase")
            .select("part", F.col("text").alias("phrase"), "a", "s.l", "s.r", "s.n", "s.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    apart = Window.partitionBy("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= most)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= most).select("part", "rank", "phrase", "a", "l", "r", "n", "score"))
