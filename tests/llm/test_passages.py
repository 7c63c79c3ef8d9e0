"""Repeated passages against a search for every string. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from surgeline.llm import passages
from surgeline.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, text_id string"
SPAN = 40


def brute_force(rows, span):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[s:s + span] for _, t in texts for s in range(len(t) - span + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - span + 1):
            if seen[t[s:s + span]] > 1:
                gone[s:s + span] = True
        spans = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
        out.append((i, len(t), int(gone.sum()), int(spans), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    chance = random.Random(3)
    prose = lambda n: "".join(chance.choice("abcdefgh é\n") for _ in range(n))
    shared, line = prose(90), prose(SPAN - 2)
    rows = [(i, prose(chance.randrange(200)) + shared + prose(30), "x") for i in range(80)]
    rows += [(100 + i, prose(60) + line + prose(60), "x") for i in range(40)]
    copy = prose(300)
    rows += [(200 + i, copy[:i * 7] + "#" + copy[i * 7:], "x") for i in range(30)]
    rows += [(300, "a" * 3000, "x"), (301, prose(50) + "a" * SPAN, "x"), (302, "abc" * 500, "x"), (303, "a" * (SPAN - 1), "x")]
    return rows + rows[:2] + [(0, prose(50) + copy, "x"), (None, copy, "x"), (None, None, "x"), (7, "", "x")]


def found(spark, rows):
    return sorted(map(tuple, passages.passage_report(spark.createDataFrame(rows, SCHEMA), SPAN).collect()), key=str)


def test_same_as_a_search_for_every_string(spark):
    rows = made_up_rows()
    assert found(spark, rows) == brute_force(rows, SPAN)


def test_anchors_that_take_several_shards(spark, monkeypatch):
    for name, value in (("CROWD", 4), ("MERGED", 200), ("SHARD_BYTES", 2000)):
        monkeypatch.setattr(passages, name, value)
    rows = made_up_rows()
    assert found(spark, rows) == brute_force(rows, SPAN)


def test_texts_longer_than_a_block(spark):
    chance = np.random.default_rng(1)
    text = bytes(chance.integers(97, 123, (1 << 20) + 5000, np.uint8)).decode()
    part = text[(1 << 20) - 300:(1 << 20) + 300]
    rows = spark.createDataFrame([(1, text, ""), (2, "-" + part + "-", ""), (3, "short", "")], SCHEMA)
    got = {r.doc_id: r for r in passages.without_repeated_passages(rows).collect()}
    assert (got[1].n_removed, got[1].n_spans, bytes(got[1].kept).decode()) == (600, 1, text.replace(part, ""))
    assert (got[2].n_removed, bytes(got[2].kept)) == (600, b"--") and got[3].n_removed == 0


def test_empty_table(spark):
    assert found(spark, []) == []


@pytest.mark.parametrize("letters", [1, 2, 4, 250])
def test_suffix_array_and_common_prefixes(letters):
    chance = np.random.default_rng(letters)
    for n in [1, 2, 3, 8, 50, 300]:
        text = np.tile(chance.integers(0, letters, max(1, n // 3)), 3)[:n].astype(np.uint8)
        b = text.tobytes()
        want = sorted(range(len(b)), key=lambda i: b[i:])
        order = suffix_array(text)
        assert order.tolist() == want
        shared = [0] + [next((k for k in range(len(b)) if b[i + k:i + k + 1] != b[j + k:j + k + 1] or max(i, j) + k >= len(b)), 0)
                        for i, j in zip(want, want[1:])]
        assert common_prefixes(text, order).tolist() == shared
