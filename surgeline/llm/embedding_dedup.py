"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions, and the projections are cut
into steps. Vectors that fall into the same steps in all directions of a table
share a bucket. The tables are laid out for the wanted cosine, so that a pair just
at it shares a bucket with a chance of at least 95 %, and a closer pair more surely.
Each bucket is named after its smallest vector; buckets of the same name are merged
over all tables, and the pairs inside are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.components import connected_components
from surgeline.llm.words import mix
from surgeline.session import cut_lineage

#: The chance at which a pair just at the wanted cosine is found.
FOUND = 0.95
#: The chance at which two vectors at right angles share a bucket of one table.
STRAY = 1e-6
#: Members of a merged bucket that are compared in one piece; larger ones are split.
PIECE = 1024
#: Vectors that are projected at once, and names of buckets that are compared at once.
ROWS = 1024


class Layout(NamedTuple):
    tables: int
    directions: int
    step: float


def same_step(distance: float, step: float) -> float:
    """The chance that two vectors at a distance fall into the same step of a random direction."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def layout(least: float) -> Layout:
    """The fewest tables that find a pair at cosine ``least`` with a chance of FOUND."""
    distance, best = math.sqrt(max(2 - 2 * least, 1e-9)), None
    for directions in range(4, 41):
        low, high = 0.01, 100.0
        for _ in range(50):
            step = (low + high) / 2
            low, high = (low, step) if same_step(math.sqrt(2), step) ** directions > STRAY else (step, high)
        tables = math.ceil(math.log(1 - FOUND) / math.log1p(-min(same_step(distance, low) ** directions, 1 - 1e-9)))
        if best is None or tables < best.tables:
            best = Layout(tables, directions, low)
    return best


def bucket_keys(unit: np.ndarray, plan: Layout, seed: int = 5) -> np.ndarray:
    """The bucket of each unit vector (rows) in each table (columns)."""
    tables, directions, step = plan
    rng = np.random.default_rng([seed, unit.shape[1]])
    axes = rng.standard_normal((unit.shape[1], tables * directions)) / step
    shift = rng.uniform(0, 1, tables * directions)
    key = np.empty((len(unit), tables), np.uint64)
    key[:] = mix(np.arange(tables, dtype=np.uint64) + np.uint64(unit.shape[1] << 32))
    for at in range(0, len(unit), ROWS):
        steps = np.floor(unit[at:at + ROWS] @ axes + shift).astype(np.int64).view(np.uint64)
        for i in range(directions):
            key[at:at + ROWS] = mix(key[at:at + ROWS] * np.uint64(0x9E3779B97F4A7C15) + steps[:, i::directions])
    return key.view(np.int64)


def _buckets(plan: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("v")
            lengths = np.diff(rows.offsets.to_numpy())
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                keys = bucket_keys(np.stack([rows[int(i)].values.to_numpy() for i in at]), plan)
                ids = batch.column("vec_id").to_numpy()[at]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, plan.tables)), pa.array(keys.ravel())],
                                                 ["vec_id", "bucket"])
    return run


def met_before(name: int, names: list[np.ndarray]) -> np.ndarray:
    """Which members, given the names of the buckets of each, share one with a smaller name."""
    member = np.repeat(np.arange(len(names)), [len(n) for n in names])
    every = np.concatenate(names)
    member, every = member[every < name], every[every < name]
    _, of, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    met = np.zeros((len(names), len(names)), bool)
    for at in range(0, len(shared), ROWS):
        some = shared[at:at + ROWS]
        place = np.full(len(count), -1)
        place[some] = np.arange(len(some))
        mine = place[of] >= 0
        holds = np.zeros((len(names), len(some)), np.float32)
        holds[member[mine], place[of[mine]]] = 1
        met |= holds @ holds.T > 0
    return met


def _compared(least: float):
    """Links inside pieces of merged buckets: how many each vector has there, and the
    smallest vector it is connected with."""
    def links(piece: tuple, ids: np.ndarray, side: np.ndarray, v: np.ndarray, names: list) -> pa.RecordBatch | None:
        near = v @ v.T >= least
        near &= ids[:, None] != ids[None, :]
        name, _, one, two = piece
        if one != two:
            near &= side[:, None] != side[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            return None
        some = np.unique(a)
        fresh = near[np.ix_(some, some)]  # a pair counts only in the first bucket where it meets
        fresh &= ~met_before(name, [names[i] for i in some])
        least_id = ids.copy()
        while True:
            now = least_id.copy()
            np.minimum.at(now, a, least_id[b])
            if (now == least_id).all():
                break
            least_id = now
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(fresh.sum(1)), pa.array(least_id[some])], ["vec_id", "links", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def compared() -> Iterator[pa.RecordBatch]:
            if held:
                ids, side, v, names = zip(*held)
                found = links(group, np.concatenate(ids), np.concatenate(side), np.concatenate(v), sum(names, []))
                if found is not None:
                    yield found

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("name", "width", "one", "two")], 1)
            ids, side = batch.column("vec_id").to_numpy(), batch.column("side").to_numpy()
            ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)) if len(keys) else []
            start = 0
            for end in ends:
                key = tuple(keys[start].tolist())
                if group is not None and key != group:
                    yield from compared()
                    held = []
                group = key
                part, names = (batch.column(c).slice(int(start), int(end - start)) for c in ("v", "names"))
                held.append((ids[start:end], side[start:end], part.flatten().to_numpy().reshape(int(end - start), -1),
                             [n.values.to_numpy() for n in names]))
                start = end
        yield from compared()
    return run


def embedding_groups(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id,
    embedding).

    Two vectors link if they share a bucket and their cosine, in double precision,
    is at least ``least``. ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the vector that stands for its group. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Rows
    that share an id share their links and do not link with each other.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    top = F.array_max(F.transform(v, F.abs))
    scaled = vectors.where("vec_id is not null").where(finite & (top > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda x: x / top).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = cut_lineage(scaled.select("vec_id", F.transform("v", lambda x: x / norm).alias("v")))
    plan = layout(least)
    members = cut_lineage(unit.mapInArrow(_buckets(plan), "vec_id long, bucket long"))
    merged = members.groupBy("bucket").agg(F.min("vec_id").alias("name"), F.max("vec_id").alias("last")).where("name < last")
    named = cut_lineage(members.join(merged, "bucket").select("vec_id", "name").distinct())
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), pieces).cast("int")
    shared = (named.join(named.groupBy("name").agg(F.count("*").alias("n")), "name").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
              .select("vec_id", "name", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    held = (unit.join(named.groupBy("vec_id").agg(F.collect_list("name").alias("names")), "vec_id")
            .withColumn("width", F.size("v")))
    piece = ["name", "width", "one", "two"]
    found = cut_lineage(shared.join(held, "vec_id").repartition(*piece).sortWithinPartitions(*piece)
                        .mapInArrow(_compared(least), "vec_id long, links long, least long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
