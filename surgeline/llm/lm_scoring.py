"""How likely texts are under a language model learned from a corpus.

The model predicts a text byte by byte by partial matching: a trie of byte contexts
counts what followed the last bytes in the running training texts. A byte that a
context has not seen is predicted by the next shorter one, without the bytes seen. Words are lower-cased
and set apart by single spaces; contexts reach across them. Inside a text the model
adapts: words that the text held before grow likelier.

The trie is a table, worked out level by level. Its most used entries are broadcast
and the others joined, so it grows with the corpus and the scores do not depend on
what is shared.

Beside it stands a plain unigram model of the same words as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.words import WordBlock, word_blocks
from surgeline.session import cut_lineage

#: Bytes of context in the trie.
ORDER = 4
#: Counts of words and entries of the trie that are broadcast at most; the others are joined.
MOST_SHARED = 400_000
#: Entries of the trie that a task gathers before it hands them on.
MOST_HELD = 2_000_000
#: What each byte seen after a context gives up of its count for the unseen ones.
ESCAPE = 0.5
#: How many tokens of the text itself weigh as much as the whole corpus.
PRIOR = 300.0
SLOT_BITS = 21
SPACE = 0x20  # before the first and after each word
#: After the last word; in a context, a place before the text. No byte of UTF-8 text.
EDGE = 0xFF
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def most_frequent(df: DataFrame, count: str, most: int) -> int:
    """A count that at most ``most`` rows reach, the smallest among steps of a tenth."""
    step = F.floor(F.log(F.col(count)) * 10)
    steps = df.where(F.col(count) > 0).groupBy(step.alias("step")).agg(
        F.count("*").alias("n"), F.min(count).alias("least"), F.max(count).alias("top")).orderBy(F.desc("step")).collect()
    total, least = 0, steps[0].top + 1 if steps else 1
    for row in steps:  # at most 437 for counts of 64 bits
        total += row.n
        if total > most:
            break
        least = row.least
    return least


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block of texts with their number."""
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            h, n = np.unique(block.hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["token", "n"])


def byte_grams(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, first, last): each byte of the running texts with the ORDER bytes
    before it, where each word starts, and where each text ends. Bytes that only
    stand before a text have the gram -1."""
    size, rows = block.end - block.start + 1, len(block.offset) - 1
    row = np.repeat(np.arange(rows), np.diff(block.offset))
    ends = np.append(0, np.cumsum(size))
    first = ends[:-1] + row * (ORDER + 1) + ORDER
    last = ends[block.offset[1:]] + np.arange(rows) * (ORDER + 1) + ORDER
    codes = np.full(int(ends[-1]) + rows * (ORDER + 1), SPACE, np.int64)
    inner = np.arange(int(ends[-1]) - len(size)) + np.repeat(first - ends[:-1] + np.arange(len(size)), size - 1)
    places = inner - np.repeat(first - block.start, size - 1)
    codes[inner] = LOWER[block.data[places]]
    codes[last] = EDGE
    before = np.append(0, last[:-1] + 1)[:rows]
    for i in range(ORDER - 1):
        codes[before + i] = EDGE
    grams = codes.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= codes[:-k] << (8 * k)
    for i in range(ORDER):
        grams[before + i] = -1
    return grams, first, last


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs, summed over many texts before it is handed on."""
    def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
        gram, same = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
        return gram, np.bincount(same, np.concatenate([n for _, n in held])).astype(np.int64)

    held: list = []
    for batch in batches:
        texts = batch.column("text")
        for block in word_blocks(texts):
            gram, n = np.unique(byte_grams(block)[0], return_counts=True)
            held.append((gram[gram >= 0], n[gram >= 0]))
            if sum(len(g) for g, _ in held) > MOST_HELD:
                held = [merged(held)]
                if len(held[0][0]) > MOST_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["gram", "n"])
                    held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(held)], ["gram", "n"])


def byte_trie(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(gram, used, p) of each gram in ``docs``: how often it occurs there and the
    log10 probability of its last byte after the others, learned from ``training``."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.select("text").mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias(name))

    grams = cut_lineage(counts(training, "n").withColumn("used", F.lit(0).cast("long"))
                        .unionByName(counts(docs, "used").withColumn("n", F.lit(0).cast("long")))
                        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("used").alias("used")))
    return cut_lineage(blended(grams).where("used > 0").select("gram", "used", F.log10("p").alias("p")))


def blended(grams: DataFrame) -> DataFrame:
    """(gram, used, p) of each row of ``grams`` (gram, n, used): the probability of its
    last byte, where ``n`` counts the grams of the training texts.

    A context gives up a part of each byte's count to escape to the next shorter one,
    which then leaves out the bytes that the longer context has seen.
    """
    shorter = None
    for k in range(ORDER + 1):
        level = (grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram"))
                 .agg(F.sum("n").alias("n"), F.sum("used").alias("used")))
        if shorter is None:
            level = level.withColumn("less", F.lit(1 / 256))
        else:
            level = (level.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)))
                     .join(shorter.select(F.col("gram").alias("end"), F.col("p").alias("less")), "end"))
        alike, seen = Window.partitionBy(F.shiftright("gram", 8)), F.col("n") > 0  # at most 256 rows
        level = (level.withColumn("total", F.sum("n").over(alike))
                 .withColumn("kinds", F.sum(seen.cast("long")).over(alike))
                 .withColumn("excluded", F.sum(F.when(seen, F.col("less")).otherwise(0.0)).over(alike)))
        unseen = F.col("total") == 0
        if k:  # the context would reach before the text
            unseen |= F.shiftright("gram", 8 * k) == EDGE
        escape = ESCAPE * F.col("kinds") / F.col("total")
        shorter = level.select("gram", "used", F.when(unseen, F.col("less")).when(seen, (F.col("n") - ESCAPE) / F.col("total"))
                               .otherwise(escape * F.col("less") / F.greatest(1 - F.col("excluded"), F.lit(1e-12))).alias("p"))
    return shorter


def held_before(words: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """For each word, given as a number, how often its row held it before."""
    key = np.repeat(np.arange(len(offset) - 1), np.diff(offset)) * (int(words.max(initial=0)) + 1) + words
    order, at = np.argsort(key, kind="stable"), np.arange(len(words))
    new = np.append(True, np.diff(key[order]) > 0)[:len(words)]
    out = np.empty(len(words), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each row of
    ``docs`` (doc_id, text), learned from ``training`` (text).

    Tokens are lower-cased words and one end for each text; null texts have only
    the end. Scores are log10 probabilities of the whole text: ``base_score`` of the
    unigram model with half a count added to every token, ``score`` of the model
    by partial matching, which codes every byte of the words and the spaces between.
    """
    ends = training.count()
    tokens = cut_lineage(training.select("text").mapInArrow(_tokens, "token long, n long")
                         .groupBy("token").agg(F.sum("n").alias("n")))
    words, kinds = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, kinds + (ends > 0)
    trie = byte_trie(docs, training)
    used = most_frequent(trie, "used", MOST_SHARED)
    shared = trie.where(F.col("used") >= used).select("gram", "p").orderBy("gram").toArrow()
    often = most_frequent(tokens, "n", MOST_SHARED)
    common = tokens.where(F.col("n") >= often).orderBy("token").toArrow()
    model = docs.sparkSession.sparkContext.broadcast(
        [t.column(c).to_numpy() for t, c in ((shared, "gram"), (shared, "p"), (common, "token"), (common, "n"))])
    floor = float(np.log10(total + 0.5 * (kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, chances, known, counts = model.value
        place = np.zeros(1 << SLOT_BITS, np.int32)  # finds most grams without a search
        place[_slots(grams)] = np.arange(len(grams))
        for batch in batches:
            size = batch.num_rows
            n_tokens, n_known = np.ones(size, np.int64), np.full(size, int(ends > 0))
            base, ppm = np.full(size, np.log10(ends + 0.5) - floor), np.zeros(size)
            rare: list = [None] * size
            open_: list = [None] * size
            for block in word_blocks(batch.column("text")):
                rows = len(block.offset) - 1
                row = np.repeat(np.arange(rows), np.diff(block.offset))
                mine = slice(block.first, block.first + rows)
                h, same = np.unique(block.hash.view(np.int64), return_inverse=True)
                c = _found(known, counts, h, 0)
                n_tokens[mine] += np.diff(block.offset)
                n_known[mine] += np.bincount(row, c[same] > 0, rows).astype(np.int64)
                base[mine] += np.bincount(row, np.where(c > 0, np.log10(c + 0.5) - floor, 0)[same], rows)
                other = np.flatnonzero(c[same] == 0)
                for r, few in _by_row(row[other], other):
                    t, k = np.unique(same[few], return_counts=True)
                    rare[block.first + r] = [{"token": a, "k": b} for a, b in zip(h[t].tolist(), k.tolist())]

                # Units are the words with the space after them, then the ends of the texts.
                gram, first, last = byte_grams(block)
                at = place[_slots(gram)]
                p = np.where(grams[at] == gram, chances[at], np.nan) if len(grams) else np.full(len(gram), np.nan)
                other = np.flatnonzero(np.isnan(p))
                p[other] = _found(grams, chances, gram[other], np.nan)
                p[gram < 0] = 0
                lost = np.flatnonzero(np.isnan(p))
                p[lost] = 0
                sums = np.append(0, np.cumsum(p))
                start = np.append(first, last)
                stop = np.append(first + block.end - block.start + 1, last + 1)
                part = sums[stop] - sums[start]
                before = np.append(held_before(same, block.offset), np.zeros(rows, np.int64))
                row = np.append(row, np.arange(rows))
                value = np.where(before > 0, np.log10(before + PRIOR * 10 ** part), np.log10(PRIOR) + part)
                if len(lost):
                    order = np.argsort(start)
                    unit = order[np.searchsorted(start[order], lost, "right") - 1]
                    value[unit] = 0
                    for r, few in _by_row(row[unit], np.arange(len(unit))):
                        u = unit[few]
                        open_[block.first + r] = [
                            {"unit": a, "before": b, "part": x, "gram": g} for a, b, x, g in
                            zip(u.tolist(), before[u].tolist(), part[u].tolist(), gram[lost[few]].tolist())]
                ppm[mine] += np.bincount(row, value, rows)
            ppm -= [(math.lgamma(n + PRIOR) - math.lgamma(PRIOR)) / math.log(10) for n in n_tokens.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens), pa.array(n_known), pa.array(base), pa.array(ppm),
                 pa.array(rare, pa.list_(pa.struct([("token", pa.int64()), ("k", pa.int64())]))),
                 pa.array(open_, pa.list_(pa.struct([("unit", pa.int64()), ("before", pa.int64()), ("part", pa.float64()),
                                                     ("gram", pa.int64())])))],
                ["doc_id", "n_tokens", "n_known", "base", "ppm", "rare", "open"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    part = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base double, ppm double, rare array<struct<token:long,k:long>>, "
               "open array<struct<unit:long,before:long,part:double,gram:long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    c = F.coalesce("n", F.lit(0))
    more = (part.select("row", F.explode("rare").alias("r")).select("row", "r.*")
            .join(tokens.where(F.col("n") < often), "token", "left").groupBy("row").agg(
                F.sum(F.when(c > 0, F.col("k")).otherwise(0)).alias("more_known"),
                F.sum(F.col("k") * (F.log10(c + 0.5) - F.lit(floor))).alias("more_base")))
    chance = F.first("part") + F.sum("p")
    late = (part.select("row", F.explode("open").alias("r")).select("row", "r.*")
            .join(trie.where(F.col("used") < used).select("gram", "p"), "gram")
            .groupBy("row", "unit").agg(F.first("before").alias("before"), chance.alias("p"))
            .groupBy("row").agg(F.sum(F.when(F.col("before") > 0, F.log10(F.col("before") + PRIOR * F.pow(F.lit(10.0), "p")))
                                      .otherwise(F.col("p") + math.log10(PRIOR))).alias("more_ppm")))
    zero = F.lit(0)
    return part.drop("rare", "open").join(more, "row", "left").join(late, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("ppm") + F.coalesce("more_ppm", zero)).alias("score"))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The value of each wanted key, from sorted keys."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _by_row(row: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The items of each row that has some."""
    order = np.argsort(row, kind="stable")
    rows, start = np.unique(row[order], return_index=True)
    return zip(rows.tolist(), np.split(items[order], start[1:]))
