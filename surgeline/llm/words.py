"""Word hashing over Arrow text columns.

Words are found and hashed with array operations on the UTF-8 bytes, about a
megabyte at a time, so no Python object is made per word and memory stays small
however many documents an Arrow batch holds. A 64-bit hash stands for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the value each byte has in a hash."""

    is_word: np.ndarray
    value: np.ndarray


def word_rule(separators: bytes, fold_case: bool = True) -> WordRule:
    """Words are the longest runs of bytes that are no separators. Bytes of
    multi-byte characters always belong to words. ``fold_case`` treats A-Z as a-z."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[65:91] += np.uint64(32)
    return WordRule(is_word, mix(code + np.uint64(1)))


SPACES = bytes([0x20, *range(0x09, 0x0E)])
SPACED = word_rule(SPACES)


@dataclass(frozen=True)
class WordBlock:
    """The words of the rows ``first`` to ``first + len(offset) - 2`` of a column.

    Row r has the words ``offset[r]`` to ``offset[r + 1]``; word i covers the
    bytes ``start[i]`` to ``end[i]`` of ``data``.
    """

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offset: np.ndarray

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """(row in the column, first word, end of its words) of each row."""
        bounds = self.offset.tolist()
        return ((self.first + r, a, b) for r, (a, b) in enumerate(zip(bounds, bounds[1:])))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        if size > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def run_hashes(data: np.ndarray, rule: WordRule) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes from each ``start`` to each ``end``."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.value[data] * up[:len(data)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * down[start])


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return off.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``most`` bytes, or one row where it is longer."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(stop, n)
        row = min(stop, n)


def cut_long_rows(column: pa.Array | pa.ChunkedArray, cut_after: np.ndarray,
                  most: int = BLOCK_BYTES) -> tuple[pa.Array, np.ndarray]:
    """The texts of a column with those of more than ``most`` bytes cut into several,
    each but the last ending in a byte that ``cut_after`` marks, and the row that
    each comes from. A text without such bytes stays whole."""
    offsets, data = text_buffers(column)
    cuts = [offsets]
    for row in np.flatnonzero(np.diff(offsets) > most):
        at, stop = offsets[row] + most, offsets[row + 1]
        while at < stop:
            after = np.flatnonzero(cut_after[data[at:min(at + most, stop)]])
            if len(after):
                cuts.append(np.array([at + after[0] + 1]))
            at += after[0] + 1 + most if len(after) else most
    parts = np.sort(np.concatenate(cuts))
    rows = np.searchsorted(offsets, parts[:-1], "right") - 1
    texts = pa.Array.from_buffers(pa.large_binary(), len(parts) - 1, [None, pa.py_buffer(parts), pa.py_buffer(data)])
    return texts, rows


def word_blocks(column: pa.Array | pa.ChunkedArray, rule: WordRule = SPACED,
                most: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """The hashed words of a text column, from at most ``most`` bytes or one row at a time."""
    if len(column) == 0:
        return
    offsets, data = text_buffers(column)
    for row, stop in row_blocks(offsets, most):
        base = offsets[row]
        b = data[base:offsets[stop]]
        rows = offsets[row:stop + 1] - base
        inner = rows[(rows > 0) & (rows < len(b))]
        w = rule.is_word[b]
        start, end = w.copy(), w.copy()
        start[1:] &= ~w[:-1]
        start[inner] = w[inner]
        end[:-1] &= ~w[1:]
        end[inner - 1] = w[inner - 1]
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        yield WordBlock(row, b, start, end, run_hashes(b, rule)(start, end), np.searchsorted(start, rows))


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int,
                 rule: WordRule = SPACED) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its runs of ``words`` words) of each row.

    A text with fewer words has its whole word sequence as its one element; a
    text without words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for block in word_blocks(column, rule):
        h = block.hash
        runs = h[:max(0, len(h) - words + 1)].copy()
        for i in range(1, words):
            runs = runs * step + h[i:i + len(runs)]
        runs = mix(runs)
        for row, a, b in block:
            if b - a >= words:
                yield row, np.unique(runs[a:b - words + 1])
            elif b > a:
                whole = h[a:a + 1]
                for i in range(a + 1, b):
                    whole = whole * step + h[i:i + 1]
                yield row, mix(whole + np.uint64(b - a))
            else:
                yield row, h[:0]
