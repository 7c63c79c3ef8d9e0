"""Repeated passages: bytes that lie in a long string which also starts elsewhere.

Suffix arrays find the repeats, but no array of all texts fits a machine, and comparing
every shard with every other one grows with the square of their number. So the
texts are first dealt out by their content:

1. Each string of ``span`` bytes has an anchor, the shorter run of bytes in it with the
   smallest hash. Neighbouring strings mostly have the same one, so a text falls into
   stretches, each with one anchor. Equal strings have equal anchors.
2. A stretch whose anchor occurs once is done. Equal stretches are kept once, with their
   number. The others go to shards of about a megabyte, by their anchor.
3. In a shard, neighbours in the suffix array with a common prefix of ``span`` bytes are repeats.
4. An anchor in very many different stretches, such as one at the edge of a licence
   text, takes several shards. Each of them hands on its sorted strings as hashes, and
   these lists are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.id_filter import with_probable
from surgeline.llm.suffixes import common_prefixes, suffix_array
from surgeline.llm.words import BLOCK_BYTES, mix, row_blocks, run_hashes, text_buffers, word_rule
from surgeline.session import cut_lineage

#: Bytes of the stretches that one shard compares.
SHARD_BYTES = 1 << 20
#: Different stretches of one anchor that go to the same shard.
CROWD = 1024

#: Strings that are merged at once.
MERGED = 1 << 20

_BYTES = word_rule(b"", fold_case=False)
_PLACE = np.uint64(BLOCK_BYTES - 1)
_RUN = "doc_id long, text_id long, first long, starts long"
_RUN_COLUMNS = ["doc_id", "text_id", "first", "starts"]


def without_repeated_passages(docs: DataFrame, span: int = 400) -> DataFrame:
    """``docs`` with (n_bytes, n_removed, n_spans, kept) instead of text.

    ``docs`` has doc_id and text. A byte is removed if it lies in a string of ``span``
    bytes that also starts at any other place, in the same text or another one; copies
    go everywhere, none is spared. ``kept`` has the remaining bytes in one piece and
    ``n_spans`` counts the removed runs. Null texts count as empty, texts
    shorter than ``span`` stay whole. Repeated rows and rows that share an id or lack one
    count as texts of their own. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    repeats = cut_lineage(repeated_starts(docs, span).groupBy("doc_id", "text_id")
                          .agg(F.collect_list(F.struct("first", "starts")).alias("runs")))
    marked = with_probable(docs, repeats, "touched", "text_id")
    none = F.lit(None).cast("array<struct<first: long, starts: long>>")
    touched = marked.where("touched").alias("d").join(
        repeats.alias("r"), F.expr("d.doc_id <=> r.doc_id and d.text_id = r.text_id"), "left").select("d.doc_id", "text", "runs")
    rows = marked.where("not touched").select("doc_id", "text", none.alias("runs")).unionByName(touched)
    return rows.mapInArrow(_cut_out(span), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_report(docs: DataFrame, span: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every text."""
    return without_repeated_passages(docs, span).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_starts(docs: DataFrame, span: int) -> DataFrame:
    """(doc_id, text_id, first, starts): runs of places at which a repeated string starts,
    in ``docs`` (doc_id, text, text_id)."""
    stretches = cut_lineage(docs.mapInArrow(_stretches(span), f"{_RUN}, anchor long, content long"))
    kinds = cut_lineage(stretches.where("anchor is not null").groupBy("anchor", "content", "starts").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_id", "first")).alias("at")))
    copied = kinds.where("n > 1").select("anchor", "content", "starts")
    copies = stretches.join(copied, ["anchor", "content", "starts"], "left_semi")
    found = cut_lineage(_pieces_to_compare(docs, kinds, span).groupBy("shard").applyInArrow(
        _compare(span), "doc_id array<long>, text_id array<long>, first array<long>, starts array<long>, "
        "anchor long, range long, strings array<long>, place array<long>"))
    in_shards = found.where("anchor is null").select(F.inline(F.arrays_zip(*_RUN_COLUMNS)))
    across = found.where("anchor is not null").groupBy("anchor", "range").applyInArrow(_merge(span), _RUN)
    out = stretches.where("anchor is null").select(*_RUN_COLUMNS)
    for more in (copies.select(*_RUN_COLUMNS), in_shards, across):
        out = out.unionByName(more)
    return out


def _pieces_to_compare(docs: DataFrame, kinds: DataFrame, span: int) -> DataFrame:
    """The bytes of all different stretches whose anchor has others and some single ones."""
    anchors = cut_lineage(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                          .where("kinds > 1 and least = 1").select("anchor", "kinds"))
    size = (anchors.agg(F.sum("kinds")).first()[0] or 0) * (span + span // 3)
    crowded = F.col("kinds") > CROWD
    part = F.pmod(F.xxhash64("content"), F.floor(F.col("kinds") / CROWD) + 1)
    shard = F.when(crowded, F.xxhash64("anchor", part)).otherwise(F.pmod("anchor", F.lit(1 + size // SHARD_BYTES)))
    ranges = F.when(crowded, 1 + F.floor(F.col("kinds") * span / 2 / MERGED)).otherwise(0)
    piece = F.struct("at.first", "starts", "anchor", "n", shard.alias("shard"), ranges.alias("ranges"))
    wanted = cut_lineage(kinds.join(anchors, "anchor").groupBy("at.doc_id", "at.text_id").agg(
        F.collect_list(piece).alias("wanted")))
    texts = with_probable(docs, wanted, "likely", "text_id").where("likely").alias("d")
    return (texts.join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id and d.text_id = w.text_id"))
            .select("d.doc_id", "d.text_id", "text", "wanted")
            .mapInArrow(_pieces(span), f"{_RUN}, anchor long, n long, shard long, ranges long, bytes binary"))


def _stretches(span: int):
    """Runs of places whose strings have the same anchor. ``content`` stands for all bytes
    of these strings. Where a text repeats one stretch again and again, the third and
    later ones are certain repeats and come as one row without anchor."""
    gram = span // 4

    def found(b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        hashed = run_hashes(b, _BYTES)
        here = np.arange(len(b) - gram + 1)
        grams = hashed(here, here + gram)
        least = (grams & ~_PLACE) | here.astype(np.uint64)
        width, have = span - gram + 1, 1
        while have < width:
            step = min(have, width - have)
            least, have = np.minimum(least[:-step], least[step:]), have + step
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
        place = np.flatnonzero(here[:len(least)] + span <= bounds[row + 1])
        at = (least[place] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (place[1:] != place[:-1] + 1)])) if len(at) else at
        first, starts = place[new], np.diff(np.append(new, len(place)))
        return row[first], first, starts, mix(grams[at[new]]), hashed(first, first + starts - 1 + span)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            for a, z in row_blocks(offsets):
                for low in range(int(offsets[a]), max(int(offsets[a]) + 1, int(offsets[z]) - span + 1), BLOCK_BYTES - span + 1):
                    b = data[low:min(low + BLOCK_BYTES, offsets[z])]
                    if len(b) < span:
                        continue
                    row, first, starts, anchor, content = found(b, np.clip(offsets[a:z + 1] - low, 0, len(b)))
                    again = np.zeros(len(row), bool)
                    again[1:] = ((row[1:] == row[:-1]) & (first[1:] == first[:-1] + starts[:-1]) & (starts[1:] == starts[:-1])
                                 & (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))
                    certain = again.copy()
                    certain[1:] &= again[:-1]
                    head = np.flatnonzero(~certain | ~np.concatenate([[False], certain[:-1]]))
                    starts = np.add.reduceat(starts, head) if len(head) else starts
                    row, first, certain = row[head] + a, first[head], certain[head]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), batch.column("text_id").take(pa.array(row)),
                         pa.array(first + low - offsets[row]), pa.array(starts),
                         pa.array(anchor[head].view(np.int64), mask=certain), pa.array(content[head].view(np.int64))],
                        [*_RUN_COLUMNS, "anchor", "content"])
    return run


def _pieces(span: int):
    """The bytes of the wanted stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            wanted = batch.column("wanted")
            row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
            parts = wanted.flatten()
            start = offsets[row] + parts.field("first").to_numpy()
            end = start + parts.field("starts").to_numpy() - 1 + span
            for a, z in row_blocks(np.concatenate([[0], np.cumsum(end - start)])):
                rows = pa.array(row[a:z])
                some = parts.slice(a, z - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_id").take(rows),
                     *(some.field(c) for c in ("first", "starts", "anchor", "n", "shard", "ranges")),
                     pa.array([data[i:j].tobytes() for i, j in zip(start[a:z].tolist(), end[a:z].tolist())], pa.binary())],
                    [*_RUN_COLUMNS, "anchor", "n", "shard", "ranges", "bytes"])
    return run


def _compare(span: int):
    """The repeats within one shard, and the sorted strings of anchors with several shards."""
    def run(shard: pa.Table) -> pa.Table:
        offsets, data = text_buffers(shard.column("bytes"))
        text = data[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        doc_id, text_id = (shard.column(c).combine_chunks() for c in ("doc_id", "text_id"))
        first, starts, anchor, n, ranges = (shard.column(c).to_numpy() for c in ("first", "starts", "anchor", "n", "ranges"))
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order) < span)
        piece = np.repeat(np.arange(len(starts)), np.diff(offsets))
        place = np.arange(len(text)) - offsets[piece]
        own = (place < starts[piece])[order]  # each place of a text belongs to one stretch
        times = np.bincount(group, np.where(own, n[piece[order]], 0))
        repeated = np.sort(order[own & (times[group] > 1) & (n[piece[order]] == 1)])
        new = np.flatnonzero(np.concatenate([[True], np.diff(repeated) > 1])) if len(repeated) else repeated
        at = repeated[new]
        runs = [(doc_id.take(pa.array(piece[at])), text_id.take(pa.array(piece[at])), first[piece[at]] + place[at],
                 np.diff(np.append(new, len(repeated))), None, None, None, None)]
        crowd = order[own & (ranges[piece[order]] > 0)]
        if len(crowd):
            hashes = run_hashes(text, _BYTES)(crowd, crowd + span)
            hashes, once = np.unique(hashes, return_index=True)
            crowd = crowd[once]
            for key in np.unique(anchor[piece[crowd]]):
                mine = anchor[piece[crowd]] == key
                spread = hashes % ranges[piece[crowd]].astype(np.uint64)
                for r in np.unique(spread[mine]):
                    chosen = mine & (spread == r)
                    pieces, number = np.unique(piece[crowd[chosen]], return_inverse=True)
                    runs.append((doc_id.take(pa.array(pieces)), text_id.take(pa.array(pieces)), first[pieces], None, int(key), int(r),
                                 hashes[chosen].view(np.int64), number * span + place[crowd[chosen]]))
        longs = pa.list_(pa.int64())
        types = {"doc_id": longs, "text_id": longs, "first": longs, "starts": longs, "anchor": pa.int64(), "range": pa.int64(),
                 "strings": longs, "place": longs}
        columns = [[v.to_pylist() if isinstance(v, pa.Array) else v for v in values] for values in zip(*runs)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
    return run


def _merge(span: int):
    """Strings that more than one shard holds, by binary search in the strings so far."""
    def run(lists: pa.Table) -> pa.Table:
        strings = [np.asarray(v.values).view(np.uint64) for v in lists.column("strings")]
        known, shared = strings[0][:0], [strings[0][:0]]
        for more in strings:
            at = np.searchsorted(known, more)
            old = np.zeros(len(more), bool)
            inside = at < len(known)
            old[inside] = known[at[inside]] == more[inside]
            shared.append(more[old])
            known = np.insert(known, at[~old], more[~old])
        shared = np.unique(np.concatenate(shared))
        out = []
        for row, more in enumerate(strings):
            place = np.asarray(lists.column("place")[row].values)[np.isin(more, shared)]
            piece = pa.array(place // span)
            doc_id, text_id, first = (lists.column(c)[row].values.take(piece) for c in ("doc_id", "text_id", "first"))
            out.append(pa.Table.from_arrays([doc_id, text_id, pa.array(first.to_numpy() + place % span),
                                             pa.array(np.ones(len(place), np.int64))], _RUN_COLUMNS))
        return pa.concat_tables(out)
    return run


def _cut_out(span: int):
    """The texts without the bytes that their runs of repeated strings cover."""
    def kept(text: bytes, runs: pa.Scalar) -> tuple[int, int, int, bytes]:
        if not runs.is_valid or not len(text):
            return len(text), 0, 0, text
        first = runs.values.field("first").to_numpy()
        order = np.argsort(first)
        first, end = first[order], (first + runs.values.field("starts").to_numpy())[order] - 1 + span
        end = np.maximum.accumulate(end)
        new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
        low, high = first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()
        rest = b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)]))
        return len(text), len(text) - len(rest), len(low), rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows = [kept(t.as_py(), r) for t, r in zip(texts, batch.column("runs"))]
            if rows:
                sizes = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:3]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *sizes, pa.array([r[3] for r in rows], pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run
