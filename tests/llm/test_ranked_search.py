"""Ranked search against scores of all documents; all texts are made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tenderflow.llm import ranked_search
from tenderflow.llm.ranked_search import best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _texts():
    random = np.random.default_rng(8)
    # Words of very different frequency, so that lists are worth skipping.
    odds = 1 / np.arange(1, 301)
    texts = [" ".join(f"w{n}" for n in random.choice(300, size, p=odds / odds.sum())) for size in random.integers(1, 90, 400)]
    odd = [None, "", " ,;\n", "W1,w2;W3\nÀ à w4_w5", "w7 " * 5000, "only-here ünique"]
    return texts + odd + [texts[3]] * 70


def _brute_force(docs, text):
    counted = [(i, Counter(_words(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    scores = []
    for doc_id, counts in counted:
        length = 50 + 50 * counts.total() * len(counted) // total
        score = 0
        for word in set(_words(text)):
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[word] + 1)))
            score += weight * (10**9 * counts[word] // (1000 * counts[word] + 20 * length))
        if score:
            scores.append((-score, doc_id is None, doc_id))
    return [(k, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:50], 1)]


@pytest.mark.parametrize(("indexed", "query_terms"), [(1 << 21, 1 << 20), (600, 40)])
def test_ranking_equals_that_of_all_scores(spark, monkeypatch, indexed, query_terms):
    monkeypatch.setattr(ranked_search, "INDEXED_TERMS", indexed)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    docs = list(enumerate(_texts()))
    docs[9] = (None, docs[9][1])
    queries = [(k, docs[k][1]) for k in (0, 5, 17, 40, 400, 401, 403, 405)] + [(99, "w1 w2 w3"), (98, "W250 w1"), (97, "nowhere"), (96, None)]
    table = spark.createDataFrame([(i, t, "own column") for i, t in docs], "doc_id long, text string, size string").repartition(3)
    items = spark.createDataFrame([(i, t, 1.5) for i, t in queries], "item_id long, text string, score double")
    got = {}
    for row in best_documents(table, items).collect():
        got.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    want = {i: found for i, t in queries if (found := _brute_force(docs, t))}
    assert {i: sorted(rows) for i, rows in got.items()} == want


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "Ab1 é,x " * 50 + "last"
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 7)
    assert [w.decode() for words in ranked_search._words(text) for w in words] == _words(text)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
