"""Whitening against numpy on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderflow.llm import whitening
from tenderflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_components_equal_those_of_numpy(spark, monkeypatch):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32).tolist()
    same = [vectors[0]] * 40
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, v, "own column") for k, v in enumerate(vectors + same + odd)] + [(None, vectors[1], ""), (7, vectors[7], "")]
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == 102

    fit = np.unique(np.floor(256 * np.array(vectors, float)).astype(int), axis=0)
    count, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    top = np.argsort(-values)[:4]
    signs = None
    for row in got:
        vector = np.floor(256 * np.array(vectors[1 if row.vec_id is None else row.vec_id if row.vec_id < 60 else 0], float)).astype(int)
        want = (vector - sums / count) @ directions[:, top] / np.sqrt(values[top])
        signs = np.sign(want * row.whitened) if signs is None else signs
        assert row.whitened == pytest.approx(want * signs, abs=1e-9)
        assert (row.n, int(row.deviation)) == (count, ((count * vector - sums) ** 2).sum())
        assert row.explained == pytest.approx(values[top] / values.sum())
        assert row.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0], ""), (2, [0.5, 2.0], "")], SCHEMA)
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in whiten(same).collect()] == [(1, 0, [None, None], [0.0, 0.0])] * 2
    line = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA)
    assert sorted(abs(r.whitened[0]) for r in whiten(line).collect()) == pytest.approx([1, 1])
    assert {r.whitened[1] for r in whiten(line).collect()} == {None}
    assert whiten(same.where(F.lit(False))).count() == 0
