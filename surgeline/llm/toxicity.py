"""Toxic texts by a subsequence string kernel and a support vector machine.

The kernel compares two words by the three-letter subsequences they share. Letters
need not be adjacent: a wider stretch counts less, so insults with dropped, gapped
or inserted characters stay close to the plain word. A document is as toxic as its
most toxic word or word spelled out in single letters.

Labels hold for documents, not words, so training alternates: pick the most toxic
word of each toxic document, fit the machine on these against words of other
documents, and pick again. The kernel is approximated by its values at a fixed
number of landmark words (Nyström). The fitted machine is a weighted sum over the
subsequences of its landmarks, which collapses into one table for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from surgeline.llm.labels import labelled_sample
from surgeline.llm.words import WordBlock, word_blocks

#: Letters, digits and multi-byte characters have classes; other bytes are gaps.
CLASSES = 64
#: The class that marks where a word starts.
START = 63
DECAY = 0.5
REACH = 5
STEPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
#: Bytes of a piece of a long word, and how many of them the next piece repeats.
LONGEST, OVERLAP = 32, 16
LANDMARKS = 600


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[97:123] = np.arange(1, 27)
    table[65:91] = np.arange(1, 27)
    table[48:58] = 27
    table[128:] = 28 + np.arange(128) % 35
    return table


CLASS = _classes()
#: The bytes that begin a letter or digit; 0xC2 and 0xE2 begin signs and punctuation.
LETTER = np.isin(np.arange(256), [*b"0123456789", *range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]) & (np.arange(256) != 0xE2)


def spans_of(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, start, stop, row) of what is scored: the words of a block, long ones in
    overlapping pieces, and insults that are spelled out letter by letter.

    Those are runs of at least three words of one letter each, whatever other
    characters stand in or between them. Their letters follow the text in ``data``,
    without the gaps. Words of two bytes hold no three-letter subsequence.
    """
    rows = np.repeat(np.arange(len(block.offset) - 1), np.diff(block.offset))
    size = block.end - block.start
    data, runs = _spelled_out(block, rows)
    short = (size > 2) & (size <= LONGEST)
    whole = runs[:, 1] - runs[:, 0] <= LONGEST
    long = np.concatenate([np.column_stack([block.start, block.end, rows])[size > LONGEST], runs[~whole]])
    cut = [(a, min(a + LONGEST, e), r) for s, e, r in long.tolist() for a in range(s, e - OVERLAP, LONGEST - OVERLAP)]
    more = np.concatenate([runs[whole], np.array(cut, np.int64).reshape(-1, 3)])
    return (data, np.concatenate([block.start[short], more[:, 0]]), np.concatenate([block.end[short], more[:, 1]]),
            np.concatenate([rows[short], more[:, 2]]))


def _spelled_out(block: WordBlock, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes followed by the letters of its spelled-out words, and the
    (start, stop, row) of each of these."""
    letter = LETTER[block.data]
    total = np.concatenate([[0], np.cumsum(letter)])
    letters = total[block.end] - total[block.start]
    spoken = np.flatnonzero(letters)
    at = np.flatnonzero(letters[spoken] == 1)
    lone = spoken[at]
    edges = np.flatnonzero((np.diff(at) > 1) | (np.diff(rows[lone]) > 0)) + 1
    first, last = np.append(0, edges), np.append(edges, len(lone))
    runs = last - first >= 3
    first, last = first[runs], last[runs]
    if not len(first):
        return block.data, np.empty((0, 3), np.int64)
    inside = np.zeros(len(block.data) + 1, np.int8)
    words = lone[np.repeat(first - np.cumsum(last - first) + last - first, last - first) + np.arange((last - first).sum())]
    inside[block.start[words]] += 1
    inside[block.end[words]] -= 1
    follows = (block.data & 0xC0) == 0x80
    lead = np.maximum.accumulate(np.where(follows, 0, np.arange(len(follows))))
    kept = (np.cumsum(inside[:-1]) > 0) & letter[lead]
    place = np.concatenate([[0], np.cumsum(kept)]) + len(block.data)
    return (np.concatenate([block.data, block.data[kept]]),
            np.column_stack([place[block.start[lone[first]]], place[block.end[lone[last - 1]]], rows[lone[first]]]))


class Strings:
    """Short byte strings laid out one after another for kernel sums."""

    def __init__(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> None:
        size = stop - start
        self.first = np.cumsum(size + REACH + 1) - size - REACH - 1
        places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        self.codes = np.zeros(int((size + REACH + 1).sum()) + REACH, np.int32)
        self.codes[self.first] = START
        self.codes[np.repeat(self.first + 1 - np.cumsum(size) + size, size) + np.arange(int(size.sum()))] = CLASS[data[places]]
        self.n = len(size)
        ones = np.ones(CLASSES ** 3, np.float32).reshape(CLASSES, CLASSES, CLASSES)
        ones[0], ones[:, 0], ones[:, :, 0] = 0, 0, 0
        self.norm = np.sqrt(np.maximum(self._sum(ones.ravel(), DECAY ** 2), 1e-6))

    def subsequences(self) -> Iterator[tuple[np.ndarray, int]]:
        """The index of each subsequence that starts at each byte, by its reach."""
        c, m = self.codes, len(self.codes) - REACH
        for a, b in STEPS:
            yield (c[:m] * CLASSES + c[a:m + a]) * CLASSES + c[b:m + b], b

    def _sum(self, table: np.ndarray, decay: float) -> np.ndarray:
        total = np.zeros(len(self.codes) - REACH, np.float32)
        for index, reach in self.subsequences():
            total += table[index] * np.float32(decay ** (reach + 1))
        return np.add.reduceat(total, self.first) if self.n else total[:0]

    def values(self, table: np.ndarray) -> np.ndarray:
        """The normalised sum of a table over the subsequences of each string."""
        return self._sum(table, DECAY) / self.norm

    def add_to(self, table: np.ndarray, i: int, weight: float) -> None:
        """Add the normalised subsequences of string i to a table."""
        a, b = int(self.first[i]), int(self.first[i + 1]) if i + 1 < self.n else len(self.codes) - REACH
        c = self.codes[a:b + REACH]
        for x, y in STEPS:
            p, q, r = c[:b - a], c[x:b - a + x], c[y:b - a + y]
            full = (p > 0) & (q > 0) & (r > 0)
            np.add.at(table, ((p * CLASSES + q) * CLASSES + r)[full], weight * DECAY ** (y + 1) / self.norm[i])


def _train(texts: pa.Array, labels: np.ndarray, rounds: int, seed: int) -> tuple[np.ndarray, float, float] | None:
    rng = np.random.default_rng(seed)
    data, docs = [], []
    for block in word_blocks(texts):
        text, start, stop, row = spans_of(block)
        for s, e, r in zip(start.tolist(), stop.tolist(), row.tolist()):
            data.append(text[s:e].tobytes().lower())
            docs.append(block.first + r)
    if not data:
        return None
    words, word = np.unique(np.array(data, object), return_inverse=True)
    pairs = np.unique(np.stack([np.array(docs, np.int64), word]), axis=1)
    doc, word = pairs
    sizes = np.array([len(w) for w in words])
    stops = np.cumsum(sizes)
    strings = Strings(np.frombuffer(b"".join(words), np.uint8), stops - sizes, stops)
    toxic = labels[doc] == 1
    clean_words = np.zeros(len(words), bool)
    clean_words[word[~toxic]] = True

    # How much more often toxic documents hold a subsequence in words that no clean one has.
    seen = np.zeros((2, CLASSES ** 3), np.float32)
    counts = np.stack([np.bincount(word[~toxic], minlength=len(words)), np.bincount(word[toxic], minlength=len(words))])
    by_byte = np.repeat(np.arange(len(words)), np.diff(np.append(strings.first, len(strings.codes) - REACH)))
    for index, reach in strings.subsequences():
        for k in (0, 1):
            np.add.at(seen[k], index, counts[k][by_byte] * np.float32(DECAY ** (reach + 1)))
    table = np.log((seen[1] + 1) / (seen[1].sum() + 1)) - np.log((seen[0] + 1) / (seen[0].sum() + 1))
    table = np.maximum(table, 0).reshape(CLASSES, CLASSES, CLASSES)
    table[0], table[:, 0], table[:, :, 0] = 0, 0, 0
    table = table.ravel()
    bias = 0.0
    for _ in range(rounds):
        value = strings.values(table)
        value[clean_words] -= 1e3  # a word of a clean document is no evidence
        order = np.lexsort((value[word], doc))
        last = np.flatnonzero(np.append(np.diff(doc[order]), 1))
        best = word[order[last]][labels[doc[order[last]]] == 1]
        insults, weight = np.unique(best[~clean_words[best]], return_counts=True)
        others = np.flatnonzero(clean_words)
        hard = others[np.argsort(-value[others])[:3000]]
        others = np.unique(np.concatenate([hard, rng.choice(others, min(len(others), 6000), replace=False)]))
        marks = np.concatenate([insults[np.argsort(-weight)][:LANDMARKS // 2],
                                rng.choice(others, min(len(others), LANDMARKS // 2), replace=False)])
        rows = np.concatenate([insults, others])
        kernel = np.empty((len(words), len(marks)), np.float32)[rows]
        part = _pick(strings, words, rows)
        for j, m in enumerate(marks):
            one = np.zeros(CLASSES ** 3, np.float32)
            strings.add_to(one, int(m), 1.0)
            kernel[:, j] = part.values(one)
        where = {int(r): i for i, r in enumerate(rows)}
        scale, axes = np.linalg.eigh(kernel[[where[int(m)] for m in marks]].astype(np.float64))
        good = scale > 1e-3
        project = axes[:, good] / np.sqrt(scale[good])
        y = np.where(np.arange(len(rows)) < len(insults), 1.0, -1.0)
        cost = np.where(y > 0, len(others) / max(1, len(insults)), 1.0) / len(others)
        w, bias = _machine(kernel @ project, y, cost)
        alpha = project @ w
        table = np.zeros(CLASSES ** 3, np.float32)
        for m, a in zip(marks, alpha):
            strings.add_to(table, int(m), float(a))
    value = strings.values(table) + bias
    top = np.full(len(labels), -3.0)
    np.maximum.at(top, doc, value[word])
    return table, float(bias), _cut(top, labels)


def _pick(strings: Strings, words: np.ndarray, rows: np.ndarray) -> Strings:
    sizes = np.array([len(words[i]) for i in rows])
    stops = np.cumsum(sizes)
    return Strings(np.frombuffer(b"".join(words[i] for i in rows), np.uint8), stops - sizes, stops)


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.eye(x.shape[1]) * ridge
    keep[-1, -1] = 1e-9
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve(a.T @ (a * c[:, None]) + keep, a.T @ (c * y[inside]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def _cut(top: np.ndarray, labels: np.ndarray) -> float:
    """The margin that separates the classes best, in the middle of its gap."""
    order = np.argsort(top)
    wrong = np.cumsum(labels[order] == 1) + np.sum(labels == 0) - np.cumsum(labels[order] == 0)
    at = np.flatnonzero(wrong == wrong.min())
    ends = top[order]
    return float(np.mean([(ends[i] + ends[min(i + 1, len(ends) - 1)]) / 2 for i in (at[0], at[-1])]))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, rounds: int = 3,
                   seed: int = 11) -> tuple[np.ndarray, float, float] | None:
    """Fit the machine on at most ``2 * per_class`` labelled documents; None if
    they are not of both classes or hold no words."""
    rows = labelled_sample(docs, labels, "toxic", per_class).orderBy("doc_id").toArrow()
    y = rows.column("label").to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    return _train(rows.column("text").combine_chunks(), y, rounds, seed)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float, float] | None) -> DataFrame:
    """``docs`` with a column ``score``, from 0 to 1; toxic documents lie above 0.5.

    Whole texts are scored. Texts without words, and all texts without a model,
    score near 0. A column that is already called ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = np.full(batch.num_rows, -3.0)
            if shared.value is not None:
                table, bias, cut = shared.value
                for block in word_blocks(batch.column("text")):
                    text, start, stop, row = spans_of(block)
                    if len(start):
                        known = np.minimum(np.searchsorted(block.start, start), len(block.start) - 1)
                        _, one, every = np.unique(np.where(block.end[known] == stop, block.hash[known], start.view(np.uint64)),
                                                  return_index=True, return_inverse=True)
                        value = Strings(text, start[one], stop[one]).values(table)[every] + bias
                        np.maximum.at(top, block.first + row, value)
                top -= cut
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-6 * top)))],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
