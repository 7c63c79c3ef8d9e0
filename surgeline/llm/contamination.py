"""Finding and removing benchmark passages in training texts.

A benchmark item is cut into windows of consecutive words. The hashes of all
windows go to every executor, whole documents are scanned for them, and each hit
is confirmed by comparing the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surgeline.llm.words import WordBlock, word_blocks, word_rule
from surgeline.session import cut_lineage

#: Letters, digits and everything outside ASCII make words.
ALPHANUMERIC = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()))
FOUND = "n_words long, hits array<struct<start:int,stop:int>>, items array<string>"


def _run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    runs = hashes[:max(0, len(hashes) - words + 1)].copy()
    for i in range(1, words):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + len(runs)]
    return runs


def _phrase(block: WordBlock, first: int, words: int) -> bytes:
    return b" ".join(block.data[block.start[i]:block.end[i]].tobytes().lower() for i in range(first, first + words))


class Windows:
    """Windows of benchmark items by their number of words and their hash."""

    def __init__(self) -> None:
        self.items: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.size = 0

    def add(self, item_id: str, text: str | None, window: int) -> None:
        for block in word_blocks(pa.array([text or ""]), ALPHANUMERIC):
            words = min(window, len(block.hash))
            for at, h in enumerate(_run_hashes(block.hash, words).tolist() if words else []):
                self.items[words, h][_phrase(block, at, words)].add(item_id)
                self.size += 1

    def table(self) -> tuple[dict[int, np.ndarray], dict]:
        """Sorted hashes by number of words, and the items behind each hash."""
        by_words = defaultdict(list)
        for words, h in self.items:
            by_words[words].append(h)
        return ({k: np.sort(np.array(v, np.uint64)) for k, v in by_words.items()},
                {k: {phrase: sorted(ids) for phrase, ids in v.items()} for k, v in self.items.items()})


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_windows: int = 500_000,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the benchmark passages found in ``text``.

    Adds ``n_words``, ``hits`` (spans of words, merged, the end exclusive) and
    ``items`` (ids of the benchmark items with an occurring window, as sorted
    text). An item with fewer words than ``window`` is one window; null and empty
    texts have no words. ``keep`` names the columns to return besides these, by
    default all; columns already called like the new ones are replaced.

    At most ``block_windows`` windows are broadcast at a time. A larger benchmark
    is worked off in blocks, one pass over the documents each.
    """
    docs = docs.drop("n_words", "hits", "items")
    names = docs.columns if keep is None else keep
    found, windows = None, Windows()
    for item in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
            "item_id is not null").toLocalIterator():
        windows.add(item.item_id, item.text, window)
        if windows.size >= block_windows:
            found = cut_lineage(_scan(docs if found is None else found, windows, docs.columns))
            windows = Windows()
    return _scan(docs if found is None else found, windows, names)


def _scan(docs: DataFrame, windows: Windows, names: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows.table())
    again = "hits" in docs.columns
    added = StructType.fromDDL(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, phrases = shared.value
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            items: list[set] = [set() for _ in range(batch.num_rows)]
            if again:
                spans = [[(s["start"], s["stop"]) for s in row] for row in batch.column("hits").to_pylist()]
                items = [set(row) for row in batch.column("items").to_pylist()]
            for block in word_blocks(batch.column("text"), ALPHANUMERIC):
                rows = len(block.offset) - 1
                n_words[block.first:block.first + rows] = np.diff(block.offset)
                for words, known in hashes.items():
                    runs = _run_hashes(block.hash, words)
                    at = np.searchsorted(known, runs)
                    at[at == len(known)] = 0
                    for i in np.flatnonzero(known[at] == runs).tolist():
                        r = int(np.searchsorted(block.offset, i, "right")) - 1
                        if i + words > block.offset[r + 1]:
                            continue
                        ids = phrases[words, int(runs[i])].get(_phrase(block, i, words))
                        if ids:
                            first = i - int(block.offset[r])
                            spans[block.first + r].append((first, first + words))
                            items[block.first + r].update(ids)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(n_words),
                 pa.array([[{"start": a, "stop": b} for a, b in _merged(s)] for s in spans],
                          pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array([sorted(s) for s in items], pa.list_(pa.string()))],
                [*names, *added.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in names), *added.fields]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document how many words lie in benchmark windows, and of which items."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, window, keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    return find_passages(docs, benchmark, window).where(F.size("hits") == 0).select(*docs.columns)
