"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

The join finds every group of documents connected by links, where two documents
link when ``100 * intersection >= percent * union`` of their sets of word runs.

1. Equal sets collapse to one node, the smallest id among them.
2. A set can lack at most ``allowed`` of its elements in any linked set. A fixed
   share of all elements, chosen by hash, is counted over the whole table; a
   node with more than ``allowed`` elements that no other node has is finished.
   This costs two aggregates and leaves little more than true near copies.
3. The rest is joined on prefixes. Elements are ordered by the number of nodes
   that hold them. A prefix takes rare elements singly and, where these do not
   reach, extends into the frequent ones, which count only as combinations of
   two from one class. Two linked sets always share a single or a combination.
   Sets of similar size must share more than others, so a set has a prefix for each
   narrow band of partner sizes, and combinations count between the same two bands only.
4. Nodes that share a signature are compared with the most typical node among
   them. Only those still unconnected afterwards are compared with each other,
   so a group of n copies needs about n comparisons. Small sketches rule out most
   pairs that differ in too many elements; each comparison of the rest is exact.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.components import connected_components
from surgeline.llm.id_filter import with_probable
from surgeline.llm.words import mix, shingle_sets
from surgeline.session import cut_lineage

#: Elements held by up to this many nodes are signatures by themselves.
RARE = 8
#: Sets from this scale on (2 ** (scale - 1) elements) are joined on a part of all
#: elements, chosen by hash: three times what a set may lack, which at this size
#: always holds a whole prefix.
LARGE = 10
#: Prefix elements for each class of frequent elements.
CLASS_SIZE = 3
#: Longs of 64 bits in a set's parity sketch.
SKETCH = 8
#: The smallest size in each band of set sizes; a band is a tenth wide.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 11 // 10))


def _allowed(percent: int):
    """How many of its n elements a set may lack in any set it links with."""
    return F.expr(f"n - ({percent} * n + 99) div 100")


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links. Null and empty
    texts have no elements and link with nothing. Rows that share an id count as
    one document with the links of all its texts. Rows without an id keep a null
    component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    profile = cut_lineage(docs.mapInArrow(
        _profiles(words), "doc_id long, n long, set_id binary, brief long"))
    sets = profile.where("n > 0 and doc_id is not null").groupBy("set_id", "brief", "n").agg(
        F.min("doc_id").alias("node"))

    sampled = docs.mapInArrow(_sampled_elements(words, percent), "element long, brief long")
    lone = (sampled.groupBy("element").agg(F.min("brief").alias("brief"), F.max("brief").alias("other"))
            .where("brief = other").groupBy("brief").agg(F.count("*").alias("lone")))
    near = cut_lineage(sets.join(lone, "brief", "left")
                       .where(F.coalesce("lone", F.lit(0)) <= _allowed(percent)).select("node", "set_id"))
    same_texts = profile.join(near, "set_id").select("doc_id", F.col("node").alias("keep"))
    edges = _near_links(docs, near, words, percent)

    shared_ids = same_texts.where("doc_id <> keep").join(
        profile.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1"), "doc_id", "left_semi")
    links = edges.unionByName(shared_ids.select(F.col("doc_id").alias("a"), F.col("keep").alias("b")))
    component = connected_components(links)
    groups = (sets.join(component, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return profile.join(groups, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Documents without an id or without words stay, and so do all rows that share
    the id that is kept.
    """
    copies = ngram_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def _overlap(n: int, m: int, percent: int) -> int:
    """How many elements sets of n and m elements share at least if they link."""
    return -(-percent * (n + m) // (100 + percent))


@dataclass(frozen=True)
class _Partners:
    """One band of sizes that a set's partners may have: the number of the two bands,
    the side of the set (0 the smaller band, 1 the larger, 2 the same), the scale and
    classes of frequent elements, which both sides see alike, and how many of its
    elements the set may lack in such a partner."""

    bands: int
    side: int
    scale: int
    classes: int
    lacks: int


def _partners(n: int, percent: int) -> Iterator[_Partners]:
    least, most = (percent * n + 99) // 100, n * 100 // percent
    own = bisect_right(BANDS, n) - 1
    for band in range(bisect_right(BANDS, least) - 1, bisect_right(BANDS, most)):
        low, high = sorted((own, band))
        lacks = BANDS[high] - min(BANDS[high], _overlap(BANDS[low], BANDS[high], percent))
        side = 2 if low == high else int(own == high)
        yield _Partners(low * len(BANDS) + high, side, BANDS[low].bit_length(), max(1, lacks // CLASS_SIZE),
                        n - _overlap(n, max(BANDS[band], least), percent))


def _within(elements: np.ndarray, scale: int, percent: int) -> np.ndarray:
    """Which elements sets of a scale are joined on."""
    part = min(1.0, 3 * (100 - percent) / 100) if scale >= LARGE else 1.0
    return elements <= np.uint64(int(part * ((1 << 64) - 1)) if part < 1 else (1 << 64) - 1)


def _near_links(docs: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes in ``near`` (node, set_id)."""
    near = near.withColumnRenamed("node", "doc_id")
    texts = with_probable(docs, near, "likely").where("likely").drop("likely").join(near, "doc_id")
    sets = cut_lineage(texts.mapInArrow(
        _element_sets(words, percent), "node long, n long, elements array<long>, joined long, part long, sketch array<long>"))
    # Elements are in unsigned order, so those to join on stand first.
    held = sets.select("node", F.explode(F.slice("elements", F.lit(1), F.col("joined").cast("int"))).alias("element"))
    common = held.groupBy("element").agg(F.count("*").alias("nodes")).where("nodes > 1")
    ordered = held.join(common, "element").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "element"))).alias("common"))
    ordered = ordered.join(sets.select("node", "n", "joined", "part"), "node").select(
        "node", "n", "joined", "part", F.col("common.nodes").alias("nodes"), F.col("common.element").alias("elements"))
    signed = cut_lineage(ordered.mapInArrow(
        _signatures(percent), "signature long, side long, node long, n long, common long"))

    typical = (signed.groupBy("signature")
               .agg(F.min(F.struct(F.expr("n - common"), "node", "n", "common")).alias("t"), F.count("*").alias("nodes"))
               .where("nodes > 1"))
    pairs = (signed.join(typical, "signature").where(F.col("node") != F.col("t.node"))
             .where(_can_link("n", "common", "t.n", "t.common", percent))
             .select(F.col("t.node").alias("a"), F.col("node").alias("b")).distinct())
    first = cut_lineage(_verified(pairs, sets, percent))

    signed = signed.join(connected_components(first), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    unsettled = (signed.groupBy("signature")
                 .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("n").alias("least_n"),
                      F.max("common").alias("most_common")).where("lo < hi"))
    rest = cut_lineage(signed.join(unsettled, "signature").where(_can_link("n", "common", "least_n", "most_common", percent))
                       .join(sets.select("node", "sketch"), "node")
                       .select("signature", "side", "node", "n", "common", "component", "sketch"))
    other = rest.where("side > 0").select(
        F.col("signature").alias("same"), *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "common", "component", "sketch")))
    once = F.expr("component < component_b or side = 0 and component > component_b")
    pairs = (rest.where("side <> 1").join(other, (F.col("signature") == F.col("same")) & once
                                          & _can_link("n", "common", "n_b", "common_b", percent) & _few_differ(percent))
             .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())
    return first.unionByName(_verified(pairs, sets, percent))


def _can_link(n: str, common: str, n_b: str, common_b: str, percent: int):
    """Whether two sets can still overlap enough, given how many elements of
    each occur in any other set."""
    return F.least(F.col(common), F.col(common_b)) * (100 + percent) >= (F.col(n) + F.col(n_b)) * percent


def _few_differ(percent: int) -> Column:
    """Whether the sketches allow a link. Each element that only one of the sets has
    flips one bit, so at least as many elements differ as bits do."""
    bits = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH))
    return bits * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("elements").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("elements").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _set_id(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _brief(set_id: bytes) -> int:
    return int.from_bytes(set_id[:8], "little", signed=True)


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids = [], []
            for _, s in shingle_sets(batch.column("text"), words):
                n.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([_brief(i) if i else None for i in ids], pa.int64())],
                ["doc_id", "n", "set_id", "brief"])
    return run


def _sampled_elements(words: int, percent: int):
    """Elements whose hash lies in the lowest part of the range; the part is a
    third more than a set may lack, so a set without near copies shows more lone
    elements than allowed."""
    top = np.uint64(int((1 << 64) * min(1.0, (100 - percent) / 100 * 4 / 3)) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, briefs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            held = 0
            for row, s in shingle_sets(batch.column("text"), words):
                part = s[:np.searchsorted(s, top, "right")]
                if len(part) and batch.column("doc_id")[row].is_valid:
                    found.append(part)
                    briefs.append(np.full(len(part), _brief(_set_id(s))))
                    held += len(part)
                if held > 500_000:
                    yield _columns(element=np.concatenate(found), brief=np.concatenate(briefs))
                    found, briefs, held = found[:1], briefs[:1], 0
            yield _columns(element=np.concatenate(found), brief=np.concatenate(briefs))
    return run


def _columns(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays.values()], list(arrays))


def _element_sets(words: int, percent: int):
    """Sets of the texts whose set is the one named beside them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            want = batch.column("set_id").to_pylist()
            for row, s in shingle_sets(batch.column("text"), words):
                if _set_id(s) == want[row]:
                    scales = {p.scale for p in _partners(len(s), percent)}
                    joined = max(np.count_nonzero(_within(s, scale, percent)) for scale in scales)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(row, 1), pa.array([len(s)], pa.int64()),
                         pa.ListArray.from_arrays(pa.array([0, len(s)], pa.int32()), pa.array(s.view(np.int64))),
                         pa.array([joined], pa.int64()),
                         pa.array([np.count_nonzero(_within(s, LARGE, percent))], pa.int64()),
                         pa.ListArray.from_arrays(pa.array([0, SKETCH], pa.int32()), pa.array(parity_sketch(s)))],
                        ["node", "n", "elements", "joined", "part", "sketch"])
    return run


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """One bit for each bucket of elements: whether their number is odd."""
    odd = np.bincount((mix(elements) % np.uint64(64 * SKETCH)).view(np.int64), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, n = batch.column("node").to_numpy(), batch.column("n").to_numpy()
            held, elements = batch.column("nodes"), batch.column("elements")
            for row in range(batch.num_rows):
                size = int(n[row])
                e = np.asarray(elements[row].values).view(np.uint64)
                joined, part = batch.column("joined")[row].as_py(), batch.column("part")[row].as_py()
                s, side = prefix_signatures(size, part, np.asarray(held[row].values), e, percent)
                if len(s):
                    yield _columns(signature=s, side=side, node=np.full(len(s), node[row]), n=np.full(len(s), size),
                                   common=np.full(len(s), size - joined + len(e)))
    return run


def prefix_signatures(n: int, part: int, held: np.ndarray, common: np.ndarray,
                      percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set of n elements and the side that the set has in each.

    ``part`` of them are among those that large sets are joined on. ``common`` has the
    elements that other sets hold too, and ``held`` in how many, in ascending order. The elements
    joined on, the length of the prefix and the number of classes depend on the
    size of the partner, so a set signs for each band of sizes that it may link with.
    """
    single, found, sides = [common[:0]], [common[:0]], [np.empty(0, np.int64)]
    for p in _partners(n, percent):
        mine = _within(common, p.scale, percent)
        elements, nodes = common[mine], held[mine]
        need = p.lacks + 1 - ((part if p.scale >= LARGE else n) - len(elements))
        if need <= 0:
            continue
        rare = int(np.searchsorted(nodes, RARE, "right"))
        single.append(elements[:min(rare, need)])
        need -= min(rare, need)
        if need <= 0:
            continue
        frequent = elements[rare:]
        of = mix(frequent) % np.uint64(p.classes)
        counts = np.ones(len(of), np.int64)
        counts[np.unique(of, return_index=True)[1]] = 0  # the first of a class has no partner yet
        taken = int(np.searchsorted(np.cumsum(counts), need)) + 1
        order = np.argsort(of[:taken], kind="stable")
        e, c = frequent[:taken][order], of[:taken][order]
        for apart in range(1, len(e)):
            same = c[apart:] == c[:-apart]
            if not same.any():
                break
            found.append(mix(mix(e[:-apart][same]) + e[apart:][same] + np.uint64(p.bands)))
            sides.append(np.full(np.count_nonzero(same), p.side))
    alone = np.unique(np.concatenate(single))
    return np.concatenate([alone, *found]), np.concatenate([np.full(len(alone), 2), *sides])
