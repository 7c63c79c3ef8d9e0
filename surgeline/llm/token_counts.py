"""Token counts that follow edits without encoding whole texts again.

A text is cut into pieces at places where the tokenizer always starts a new word,
so the counts of the pieces add up. A segment tree over the pieces holds the length
and the count of every subtree. An edit encodes only the pieces it touches, and a
neighbour where the edit spoils the cut between them, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies given as ranks split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1000


def _cut_between(left: str, right: str) -> bool:
    """Whether a word always starts between two texts: a space before a letter,
    after anything but white space."""
    return not left or not right or (not left[-1].isspace() and right[0] == " " and right[1:2].isalpha())


def pieces(text: str) -> list[str]:
    out, start = [], 0
    at = text.find(" ", PIECE)
    while at >= 0:
        if not text[at - 1].isspace() and text[at + 1:at + 2].isalpha():
            out.append(text[start:at])
            start = at
            at += PIECE - 1
        at = text.find(" ", at + 1)
    return [*out, text[start:]]


class TokenTree:
    """The pieces of one text under a segment tree of lengths and token counts."""

    def __init__(self, text: str, count: Callable[[str], int]) -> None:
        self.count_of, self.encoded = count, 0
        self.texts = pieces(text)
        self.leaves = 1 << (len(self.texts) - 1).bit_length()
        self.length, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, piece in enumerate(self.texts):
            self.length[self.leaves + i], self.tokens[self.leaves + i] = len(piece), count(piece)
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def _add_up(self, node: int) -> None:
        for sums in (self.length, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The piece that holds a position, and the position inside it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if at >= self.length[node] and self.length[node + 1]:
                at -= self.length[node]
                node += 1
        return node - self.leaves, at

    def _set(self, piece: int, text: str) -> None:
        self.texts[piece] = text
        node = self.leaves + piece
        self.length[node], self.tokens[node] = len(text), self.count_of(text) if text else 0
        self.encoded += len(text)
        while node > 1:
            node //= 2
            self._add_up(node)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of the characters from start to stop."""
        first, a = self._find(start)
        last, b = self._find(stop) if stop > start else (first, a)
        new = self.texts[first][:a] + text + self.texts[last][b:]
        before = next((i for i in range(first - 1, -1, -1) if self.texts[i]), None)
        while before is not None and not _cut_between(self.texts[before], new):
            new, first = self.texts[before] + new, before
            before = next((i for i in range(first - 1, -1, -1) if self.texts[i]), None)
        after = next((i for i in range(last + 1, len(self.texts)) if self.texts[i]), None)
        while after is not None and not _cut_between(new, self.texts[after]):
            new, last = new + self.texts[after], after
            after = next((i for i in range(last + 1, len(self.texts)) if self.texts[i]), None)
        for i in range(first + 1, last + 1):
            if self.texts[i]:
                self._set(i, "")
        self._set(first, new)


def rank_counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text, from the contents of a file of
    base64 tokens and their ranks."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def count_edited(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_edits, n_tokens_edited, n_encoded_again) of each row of
    ``docs`` (doc_id, text, edits).

    ``edits`` is an array of (start, stop, text): what replaces the characters from
    start to stop of the original text. Edits don't overlap; a null array has none.
    ``n_encoded_again`` is the number of characters that the edits made it encode.
    Null texts are empty. ``vocabulary`` is the path of a file of tokens and ranks
    on the driver, by default the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = rank_counter(ranks.value)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits").to_pylist()):
                tree = TokenTree(text.as_py() or "", count)
                before = tree.total
                for edit in sorted(edits or [], key=lambda e: e["start"], reverse=True):
                    tree.replace(edit["start"], edit["stop"], edit["text"] or "")
                rows.append((before, len(edits or []), tree.total, tree.encoded))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(4))],
                ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_encoded_again"])

    docs = docs.select("doc_id", "text", F.col("edits").cast("array<struct<start:int,stop:int,text:string>>").alias("edits"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_edited long, n_encoded_again long")
