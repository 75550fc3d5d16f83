"""Toxicity where every document outside the held-out fold has a label. All texts are made up."""

import numpy as np

from tenderflow.llm.toxicity import toxicity_scores


def test_toxic_texts_are_found_when_all_others_are_labelled(spark):
    rng = np.random.default_rng(6)
    texts = [(i, " ".join(f"w{n}" for n in rng.integers(0, 400, 60)) + " nastyword" * (i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    held = [r for r in toxicity_scores(docs, labels).collect() if r.held_out]
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held]) > 0.95
