"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A word is described by itself and its first letters. How much more often each
of these occurs in toxic than in unlabelled texts gives every word an evidence
value; a logistic classifier over the strongest and the number of such words in
a text is trained with the non-negative positive-unlabelled risk, which
corrects the unlabelled loss for the toxic texts among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.labelled import bounded, fold, learnable
from tenderflow.llm.tables import stored
from tenderflow.llm.words import Words, chunks

FOLDS, HELD_OUT = 3, 1
# Bounds of the training sample, whatever the size of the corpus.
TOXIC_ROWS = 10_000
UNLABELLED_ROWS = 20_000
FEATURE_BITS = 21
PREFIX_BYTES = range(3, 11)
LEVELS = (0.25, 0.5, 1.0, 1.5, 2.0)

Batches = Iterator[pa.RecordBatch]


def word_features(words: Words) -> Iterator[np.ndarray]:
    """Feature numbers of all words, first of the whole words, then of their beginnings."""
    shift = np.uint64(64 - FEATURE_BITS)
    yield (words.hashes >> shift).astype(np.int32)
    for size in PREFIX_BYTES:
        yield (words.prefixes(size) >> shift).astype(np.int32)


def _occurrences(batches: Batches) -> Batches:
    """For each feature, in how many toxic and in how many unlabelled texts it occurs."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        for part in chunks(batch):
            words = Words(part["text"], lower=True)
            features = np.column_stack(list(word_features(words)))
            for toxic, start, end in zip(part["toxic"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                counts[int(toxic)][np.unique(features[start:end])] += 1
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype("<i4").tobytes() for _ in [0]), pa.array(counts[:, used].tobytes() for _ in [0])],
        ["features", "counts"],
    )


def _evidence(toxic: np.ndarray, other: np.ndarray, rows: tuple[int, int]) -> np.ndarray:
    """A cautious log ratio of the two rates: two standard errors below the estimate."""
    toxic, other = np.maximum(toxic, 0) + 0.5, np.maximum(other, 0) + 0.5
    ratio = np.log(toxic / (rows[0] + 1)) - np.log(other / (rows[1] + 1))
    return np.maximum(ratio - 2 * np.sqrt(1 / toxic + 1 / other), 0).astype(np.float32)


def _inputs(words: Words, evidence: np.ndarray) -> np.ndarray:
    """Classifier inputs of each text from the evidence of its words."""
    best = np.zeros(len(words.starts) + 1, np.float32)
    for features in word_features(words):
        np.maximum(best[:-1], evidence[features], out=best[:-1])
    counts = np.diff(words.first)
    filled = counts > 0
    columns = np.zeros((len(counts), len(LEVELS) + 2))
    if filled.any():
        starts = words.first[:-1][filled]
        columns[filled, 0] = np.maximum.reduceat(best, starts)
        for k, level in enumerate(LEVELS):
            columns[filled, k + 1] = np.log1p(np.add.reduceat((best >= level).astype(np.int64), starts))
    columns[:, -1] = np.log1p(counts)
    return columns


def _training_inputs(counts, rows: tuple[int, int]) -> Callable[[Batches], Batches]:
    """Inputs of the training texts, each judged without its own occurrences."""

    def run(batches: Batches) -> Batches:
        toxic, other = counts.value
        without = [_evidence(toxic, other - 1, rows), _evidence(toxic - 1, other, rows)]
        for batch in batches:
            for part in chunks(batch):
                words = Words(part["text"], lower=True)
                marks = np.asarray(part["toxic"].to_pylist(), bool)
                values = np.where(marks[:, None], _inputs(words, without[1]), _inputs(words, without[0]))
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(values.tolist())], ["toxic", "inputs"])

    return run


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, taken: float = 0.0, steps: int = 2000, rate: float = 0.05
) -> np.ndarray:
    """Weights (the last one constant) that minimise the non-negative risk with logistic loss.

    The risk is ``prior * R(positive as 1)`` plus the loss of the unlabelled rows
    as 0 less that of the positives among them; where this difference is
    negative, the step goes against it instead. ``taken`` is the share of all
    rows that are known positives and so missing from the unlabelled ones.
    """
    hidden = max(prior - taken, 0.0)
    positive, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (positive, unlabelled))
    weights = np.zeros(positive.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        up, all_up = positive @ weights, unlabelled @ weights
        p, u = 1 / (1 + np.exp(-up)), 1 / (1 + np.exp(-all_up))
        rest = (1 - taken) * np.logaddexp(0, all_up).mean() - hidden * np.logaddexp(0, up).mean()
        gradient = (1 - taken) * (u @ unlabelled) / len(u) - hidden * (p @ positive) / len(p)
        gradient = -gradient if rest < 0 else gradient - prior * ((1 - p) @ positive) / len(p)
        gradient[:-1] += 1e-4 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _score(model) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        evidence, centre, scale, weights = model.value
        for batch in batches:
            for part in chunks(batch):
                inputs = (_inputs(Words(part["text"], lower=True), evidence) - centre) / scale
                scores = 1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -500, 500)))
                yield part.drop_columns(["text"]).append_column("score", pa.array(scores))

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the toxicity of every whole text.

    Takes ``doc_id`` and ``text`` and labels with ``doc_id`` and ``toxic`` (0 or
    1). Confirmed toxic texts and a sample of all others, labelled or not, come from
    outside the held-out third, whose labels also are left out of the class prior. Returns
    one row per input row: ``doc_id``, ``held_out`` and ``score``, the estimated
    probability. Null and empty texts are scored as texts without words. With
    no confirmed toxic text every score is 0.
    """
    session = docs.sparkSession
    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    known = learnable(labels, "toxic", FOLDS, HELD_OUT)
    prior = known.agg(F.avg("label")).first()[0]
    if not prior:
        return rows.select("doc_id", "held_out", F.lit(0.0).alias("score"))

    # Both lists of ids are bounded, so they may be broadcast.
    toxic = bounded(known.where("label = 1").select("doc_id"), TOXIC_ROWS, "doc_id")
    usable = docs.select("doc_id").where(fold(FOLDS) != HELD_OUT)
    others = bounded(usable.join(F.broadcast(toxic), "doc_id", "left_anti"), UNLABELLED_ROWS, "doc_id")
    wanted = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False))).distinct()
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("toxic", "text"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    sizes = (sizes.get(True, 0), sizes.get(False, 0))
    if not all(sizes):
        return rows.select("doc_id", "held_out", F.lit(0.0).alias("score"))

    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, part in sample.mapInArrow(_occurrences, "features binary, counts binary").toLocalIterator():
        counts[:, np.frombuffer(features, "<i4")] += np.frombuffer(part, np.int32).reshape(2, -1)
    counts = counts[::-1].copy()
    shared = session.sparkContext.broadcast(counts)
    learned = sample.mapInArrow(_training_inputs(shared, sizes), "toxic boolean, inputs array<double>").toArrow()
    inputs, marks = np.array(learned["inputs"].to_pylist()), np.asarray(learned["toxic"].to_pylist(), bool)
    centre, scale = inputs.mean(0), inputs.std(0) + 1e-3
    inputs = (inputs - centre) / scale
    weights = fit_positive_unlabelled(inputs[marks], inputs[~marks], prior, sizes[0] / usable.count())
    model = session.sparkContext.broadcast((_evidence(*counts, sizes), centre, scale, weights))
    return rows.mapInArrow(_score(model), "doc_id long, held_out boolean, score double")
