"""Document quality by supervised subword embeddings.

Every word and every run of three or four bytes inside a word has a vector,
found by hashing. A document is the mean of its vectors, and a softmax layer
turns the mean into class probabilities. Vectors and layer are learned together
by stochastic gradient descent on a bounded sample of labelled documents.

A mean passes through the linear layer unchanged, so the trained model reduces to
one number per hash bucket, which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from surgeline.llm.labels import labelled_sample
from surgeline.llm.words import SPACES, WordBlock, word_blocks, word_rule

BUCKET_BITS = 17
DIMENSIONS = 8
RUNS = (3, 4)
#: The bucket that marks a word equal to the one before it, whatever the word.
REPEATED = 0
#: Vectors move this much faster than the layer, as a document's weight is spread over many.
STRIDE = 30
#: Letter case tells shouted text from ordinary text.
CASED = word_rule(SPACES, fold_case=False)


def _features(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's words and byte runs, and the byte each starts at."""
    shift = np.uint64(64 - BUCKET_BITS)
    left = np.zeros(len(block.data), np.int64)  # bytes of the word from here on
    sizes = block.end - block.start
    left[np.repeat(block.start, sizes) + _within(sizes)] = np.repeat(sizes, sizes) - _within(sizes)
    again = np.zeros(len(block.hash), bool)
    again[1:] = block.hash[1:] == block.hash[:-1]
    again[block.offset[:-1][block.offset[:-1] < len(again)]] = False
    buckets = [(block.hash >> shift).astype(np.int32), np.full(np.count_nonzero(again), REPEATED, np.int32)]
    places = [block.start, block.start[again]]
    code = block.data.astype(np.uint64)
    for n in RUNS:
        at = np.flatnonzero(left >= n)
        run = np.full(len(at), n, np.uint64)
        for i in range(n):
            run = run * np.uint64(257) + code[at + i]
        buckets.append((run * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32))
        places.append(at)
    return np.concatenate(buckets), np.concatenate(places)


def _within(sizes: np.ndarray) -> np.ndarray:
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _by_row(block: WordBlock, places: np.ndarray) -> np.ndarray:
    """The row, counted in the block, that holds each byte position."""
    first = np.append(block.start, len(block.data))[block.offset[:-1]]
    return np.searchsorted(first, places, "right") - 1


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, buckets, weights) of each document; the weights add up to 1."""
    for batch in batches:
        for block in word_blocks(batch.column("text"), CASED):
            buckets, places = _features(block)
            rows = _by_row(block, places)
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(len(block.offset)))
            for r in range(len(block.offset) - 1):
                found, counts = np.unique(buckets[order[bounds[r]:bounds[r + 1]]], return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("label").slice(block.first + r, 1), pa.array([found.tolist()], pa.list_(pa.int32())),
                         pa.array([(counts / counts.sum()).tolist()], pa.list_(pa.float32()))],
                        ["label", "buckets", "weights"])


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, updates: int = 10_000,
                  rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Fit the classifier and return its bucket values; the last is the bias.

    At most ``2 * per_class`` labelled documents are used, as bags of hashed
    features. Classes weigh the same in training. Without documents of both
    classes the model is all zero and scores everything 0.5.
    """
    rows = (labelled_sample(docs, labels, "quality", per_class)
            .mapInArrow(_bags, "label int, buckets array<int>, weights array<float>").toArrow())
    y = rows.column("label").to_numpy()
    if len(set(y.tolist())) < 2:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    bags = [(np.asarray(b.values), np.asarray(w.values)) for b, w in zip(rows.column("buckets"), rows.column("weights"))]
    by_class = [np.flatnonzero(y == k) for k in (0, 1)]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    for step in range(updates):
        k = step % 2
        buckets, weights = bags[rng.choice(by_class[k])]
        mean = weights @ vectors[buckets]
        out = layer @ mean + bias
        error = np.exp(out - out.max())
        error /= error.sum()
        error[k] -= 1
        lr = rate * (1 - step / updates)
        back = error @ layer
        layer -= lr * np.outer(error, mean)
        bias -= lr * error
        vectors[buckets] -= np.float32(lr * STRIDE) * weights[:, None] * back
    return np.append(vectors @ (layer[1] - layer[0]), bias[1] - bias[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score``, the probability of good quality.

    Whole texts are scored, in pieces of bounded size. Null texts and texts
    without words get the score of the bias alone. A column that is already
    called ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = shared.value
        for batch in batches:
            score = np.full(batch.num_rows, values[-1], np.float64)
            for block in word_blocks(batch.column("text"), CASED):
                buckets, places = _features(block)
                rows, n = _by_row(block, places), len(block.offset) - 1
                counts = np.bincount(rows, minlength=n)
                score[block.first:block.first + n] += np.bincount(rows, values[buckets], n) / np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(score, -500, 500))))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
