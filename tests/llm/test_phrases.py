"""Collocations against a plain count. All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from surgeline.llm import phrases, words

SCHEMA = "doc_id long, text string, lang string, part string"


def brute_force(rows, threshold, most, longest=5):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(w)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for p in candidates.keys() - inside:
            score, cut = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, f[()], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_rows():
    chance = random.Random(5)
    words_of = {"en": "the of Red red fox river bank open data lake".split(), None: ["über", "den", "Fluss", "\x00x", "ß"]}
    rows = []
    for i in range(300):
        lang = chance.choice(["en", "en", None])
        text = "".join(chance.choice(words_of[lang]) + chance.choice([" ", " ", " ", "\t ", ". ", "\x0b", " , "])
                       for _ in range(chance.randrange(60)))
        rows.append((i, text + (" new york city hall" if i % 3 else ""), lang, "x"))
    return rows + rows[:20] + [(None, None, "en", "x"), (1, "", "en", "x"), (2, ". , ;", "en", "x")]


@pytest.mark.parametrize("shards", [1, 3])
def test_same_as_a_plain_count(spark, shards):
    rows = made_up_rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), threshold=20, most=40, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20, 40)


def test_no_frequent_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "a b c", "en", "x")], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = "one two three. " * 100 + "no end in this part " * 30 + ". last"
    texts, rows = words.cut_long_rows(words.pa.array(["", text, "short. text", None]), phrases._ENDS, most=64)
    parts = [t.as_py().decode() for t in texts]
    assert "".join(parts) == text + "short. text" and len(parts) > 20
    assert all(p.endswith(".") for p, r, after in zip(parts, rows, rows[1:]) if p and r == after == 1)
    assert [p for p, r in zip(parts, rows) if r == 2 and p] == ["short. text"]


def test_counting_takes_little_memory():
    texts = [" ".join(f"w{i}" for i in range(a, a + 1000)) for a in range(0, 1_500_000, 1000)]
    batch = pa.RecordBatch.from_pydict({"part": ["en"] * len(texts), "text": texts})
    counted = phrases._active_phrases(phrases._NONE, phrases._NONE, True, 5)
    list(counted(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    try:
        sizes = [(b.num_rows, sum(b.column("n").to_pylist())) for b in counted(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(n for _, n in sizes) == 2 * 1_500_000  # each word, and the part once a word
    assert max(rows for rows, _ in sizes) <= phrases.HANDED_ON and peak < 64 << 20
