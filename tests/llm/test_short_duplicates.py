"""Near duplicates among short texts, against all pairs. All texts are made up."""

import itertools

import numpy as np

from tenderflow.llm import near_duplicates as module
from tenderflow.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_no_link_between_short_texts_is_lost(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(150):
        words = [f"w{n}" for n in rng.integers(0, 10_000, rng.integers(7, 26))]
        texts += [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(words[1:]), " ".join([*words, "more"])]
    # Without agreeing bands, only the first shingles are left to find the pairs.
    monkeypatch.setattr(module, "signatures", lambda sets: np.arange(len(sets) * module.BANDS, dtype=np.int64) + int(sets[0][0] >> np.uint64(2)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    sets = list(map(_shingles, texts))
    lowest = list(range(len(texts)))
    for first in range(0, len(texts), 4):
        for _ in range(3):
            for a, b in itertools.combinations(range(first, first + 4), 2):
                both = len(sets[a] & sets[b])
                if min(len(sets[a]), len(sets[b])) <= 16 and 100 * both >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {k for k, c in enumerate(lowest) if got[k] > c} == set()
    assert len({c for c in lowest}) < 500
