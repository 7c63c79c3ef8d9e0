"""The filter audit against filters applied one after the other to made-up texts."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from surgeline.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, good boolean"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", "".join(letter for letter, fails in {
            "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": i is not None and first[text] < i}.items() if fails)


def brute_force(rows, labels):
    good, toxic = ({i for i, *v in labels if v[k] == 1 and i is not None} for k in (0, 1))
    out, shapley = defaultdict(lambda: [0] * 6), Counter()
    for i, part, failed in failures(rows):
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = out[part, "".join(order), step]
                if letter not in failed:
                    row[0] += not gone
                    continue
                row[2] += gone
                row[3] += failed == letter
                if not gone:
                    row[1] += 1
                    row[4] += i in good
                    row[5] += i in toxic
                    shapley[part, letter] += 1
                gone = True
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items())


def made_up_rows():
    chance = random.Random(2)
    kinds = [lambda n: " ".join(f"w{chance.randrange(10 ** 6)}" for _ in range(n)), lambda n: "same word " * n,
             lambda n: "LOUD" * n, lambda n: f"price # {n}\n", lambda n: "é\x0b" * n]
    texts = ["".join(chance.choice(kinds)(chance.choice([2, 99, 100, 130])) for _ in range(chance.randrange(1, 3))) for _ in range(60)]
    rows = [(i, chance.choice(texts), chance.choice(["en", "de", None, ""]), "x", True) for i in range(200)]
    return rows + rows[:3] + [(None, texts[0], "en", "x", True), (None, None, "en", "x", True), (3, texts[1], "en", "x", True)]


def test_same_as_filters_one_after_the_other(spark):
    rows, labels = made_up_rows(), [(i, i % 2, i % 5 == 0) for i in range(0, 250, 3)] + [(3, 1, None), (None, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    got = filter_audit.filter_interactions(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, labels)


def test_result_does_not_depend_on_the_size_of_the_filter(spark, monkeypatch):
    docs, labels = spark.createDataFrame(made_up_rows(), SCHEMA), spark.createDataFrame([], LABELS)
    wide = filter_audit.filter_interactions(docs, labels).collect()
    monkeypatch.setattr(filter_audit, "FILTER_WORDS", 1)
    assert sorted(filter_audit.filter_interactions(docs, labels).collect()) == sorted(wide)


def test_filters_of_ones_own(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "bb", "en"), (3, "a", "en")], "doc_id long, text string, lang string")
    got = filter_audit.filter_interactions(docs, spark.createDataFrame([], LABELS), lambda text: {"L": F.length(text) > 1}, "R")
    assert {(r.filter_order, r.step): (r.kept, r.removed) for r in got.collect()} == {
        ("LR", 1): (2, 1), ("LR", 2): (1, 1), ("RL", 1): (2, 1), ("RL", 2): (1, 1)}


def test_empty_tables(spark):
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0
