"""Lexical search and hard negatives against plain statements of their rules, on small tables made up here."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm import hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain_search(documents, items, k):
    rows = [(doc_id, plain_terms(text)) for doc_id, text in documents]
    n, total = sum(bool(t) for _, t in rows), sum(len(t) for _, t in rows)
    df = {}
    for _, terms in rows:
        for term in set(terms):
            df[term] = df.get(term, 0) + 1
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in rows:
            m = 100 - 90 + (90 * len(terms) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * terms.count(t)) // (1000 * terms.count(t) + 8 * m))
                        for t in set(plain_terms(text)) & set(terms))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block, bundle, item_bytes", [(4096, 256, 8_000_000), (7, 3, 300)])
def test_search_equals_plain_scores(spark, monkeypatch, block, bundle, item_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE", bundle)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    chance = random.Random(1)
    words = [f"w{int(chance.paretovariate(0.6))}" for _ in range(400)] + ["É", "é", "日本", "x_y", "A1"]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "...", texts[0], texts[0].upper(), "w1 " * 5000, "\x00w1\x7fw2"] + [texts[3]] * 30
    documents = list(enumerate(texts)) + [(None, texts[5]), (3, texts[7])]
    items = [(i, " ".join(chance.choices(words, k=12))) for i in range(20)] + [(20, None), (21, "never-seen"), (22, texts[3])]
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, term string")
    found = lexical_search.search(table.repartition(5), spark.createDataFrame(
        [(*i, 0) for i in items], "item_id int, text string, rank int"), 10).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(documents, items, 10)


def test_search_takes_rows_of_an_item_together(spark):
    documents = spark.createDataFrame([(1, "red"), (2, "blue red"), (3, "green")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("a", "blue"), ("a", "red"), (None, "green")], "item_id string, text string")
    found = lexical_search.search(documents, items, 2).collect()
    assert sorted((str(r.item_id), r.rank, r.doc_id) for r in found) == [("None", 1, 3), ("a", 1, 2), ("a", 2, 1)]
    none = documents.limit(0)
    assert lexical_search.search(none, items).count() == 0 and lexical_search.search(documents, items.limit(0)).count() == 0


def plain_negatives(rows, every, positives=5, negatives=3):
    sound = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            sound[vec_id] = min(sound.get(vec_id, row), row)

    def score(a, b):
        return sum(x * y for x, y in zip(sound[a][1], sound[b][1], strict=False))

    out = []
    for anchor in (v for v in sound if v % every == 0):
        ranked = sorted((-score(anchor, v), v) for v in sound if v != anchor)
        for minus, positive in [x for x in ranked if sound[x[1]][0] == sound[anchor][0]][:positives]:
            fitting = [(s, v) for s, v in ranked if sound[v][0] != sound[anchor][0]
                       and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, i + 1, v, -minus, -s) for i, (s, v) in enumerate(fitting[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("most", [8192, 4])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(hard_negatives, "ANCHORS", most)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + chance.normal(size=8) * 0.7).round(3).tolist(), int(chance.integers(4))) for i in range(240)]
    rows += [(300 + i, rows[10][1], i % 2) for i in range(12)]  # ties
    rows += [(400, [0.0] * 8, 1), (405, [0.0] * 8, 1), (401, None, 1), (402, [1.0] * 8, None), (None, [1.0] * 8, 1), (403, [1.0, None] * 4, 1),
             (410, [float("nan")] * 8, 1), (415, [float("inf")] * 8, 1), (420, [1.0, 2.0], 3), (425, [], 2),
             (430, [900.0] * 8, 1), (5, rows[6][1], 0), (5, rows[6][1], 0)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, label int, score double")
    found = hard_negatives.hard_negatives(table.repartition(4), F.col("vec_id") % 5 == 0)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 5)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
