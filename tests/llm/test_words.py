import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.llm.token_counts import TokenTree
from surgeline.llm.words import shingle_sets, word_blocks

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbé \t\n.ß中", max_size=30)), max_size=8)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_equal_words_have_equal_hashes_and_others_differ(texts):
    words = [plain_words(t) for t in texts]
    hashes, row_words = {}, []
    for block in word_blocks(pa.array(texts, pa.string())):
        for row, a, b in block:
            row_words.append(block.hash[a:b].tolist())
    assert [len(w) for w in row_words] == [len(w) for w in words]
    for found, want in zip(row_words, words):
        for h, w in zip(found, want):
            assert hashes.setdefault(h, w) == w
    assert len(set(hashes.values())) == len(hashes)


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.integers(1, 4))
def test_shingle_sets_have_the_size_of_plain_sets(texts, k):
    sizes = [len(s) for _, s in shingle_sets(pa.array(texts, pa.string()), k)]
    plain = [plain_words(t) for t in texts]
    assert sizes == [len({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))}) if w else 0 for w in plain]


def test_rows_longer_than_a_block_keep_all_words():
    long = "word " * 600_000
    (first, words), (_, none) = [(r, b - a) for block in word_blocks(pa.array([long, ""])) for r, a, b in block]
    assert (first, words, none) == (0, 600_000, 0)


@settings(deadline=None, max_examples=80)
@given(st.text(alphabet="ab  \n'st1.", max_size=60), st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 9), st.text(alphabet="a b1", max_size=6)), max_size=6))
def test_edited_tree_counts_like_a_fresh_one(part, edits):
    import regex

    from surgeline.llm.token_counts import PATTERN

    def count(text):
        return len(regex.findall(PATTERN, text))

    text = (part + " and more words follow") * 40
    tree = TokenTree(text, count)
    assert tree.total == count(text)
    for at, size, new in edits:
        start = at % (len(text) + 1)
        stop = min(len(text), start + size)
        text = text[:start] + new + text[stop:]
        tree.replace(start, stop, new)
        assert tree.text == text
        assert tree.total == count(text)


def test_bytes_after_each_context_have_probability_one(spark):
    from surgeline.llm.lm_scoring import EDGE, ORDER, blended, byte_grams

    block, = word_blocks(pa.array(["the", "then", "that", "ab", "a"]))
    grams, n = np.unique(byte_grams(block)[0], return_counts=True)
    counts = dict(zip(grams[grams >= 0].tolist(), n[grams >= 0].tolist()))
    contexts = {}
    for context in (b"", b" ", b" t", b" th", b" the", b"xyzt", b" a", b"qq"):
        contexts[context] = int.from_bytes(context.rjust(ORDER, bytes([EDGE])), "big")
    every = {code << 8 | b for code in contexts.values() for b in range(256)} | set(counts)
    table = spark.createDataFrame([(g, counts.get(g, 0), 1) for g in every], "gram long, n long, used long")
    p = {r.gram: r.p for r in blended(table).collect()}
    for context, code in contexts.items():
        assert abs(sum(p[code << 8 | b] for b in range(256)) - 1) < 1e-6, context


def test_sketches_differ_in_no_more_bits_than_sets_do_in_elements():
    from surgeline.llm.ngram_join import parity_sketch

    rng = np.random.default_rng(7)
    for size, change in itertools.product((1, 50, 3000), (0, 1, 20, 1000)):
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        two = np.unique(np.concatenate([one[change // 2:], rng.integers(0, 1 << 63, change).astype(np.uint64)]))
        bits = sum(int(x).bit_count() for x in (parity_sketch(one) ^ parity_sketch(two)).view(np.uint64))
        differ = len(np.setxor1d(one, two))
        assert bits <= differ and (bits - differ) % 2 == 0
        assert differ > 25 or bits >= differ - 8
