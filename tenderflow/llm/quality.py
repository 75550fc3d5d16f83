"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.labelled import bounded, fold, learnable
from tenderflow.llm.tables import stored, text_key
from tenderflow.llm.words import Words, chunks

FOLDS, HELD_OUT = 5, 0
FIT_ROWS = 50_000
SHRINKAGE = 0.1

_KINDS = np.full(256, 6, np.uint8)  # all other ASCII signs
_KINDS[97:123] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[9, 11, 12, 13, 32]] = 3
_KINDS[10] = 4
_KINDS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 5
_KINDS[128:] = 7


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, finite at 0 and 1."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def statistics(texts: pa.Array) -> np.ndarray:
    """Transformed statistics of whole texts, a row each: sizes, signs, repeats."""
    words = Words(texts, lower=True)
    counts = np.diff(words.first)
    ends = np.append(words.starts, len(words.data))[words.first]
    kinds = np.zeros((len(texts), 8))
    distinct, most, next_same = (np.zeros(len(texts)) for _ in range(3))
    letters = _KINDS[words.data]
    for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if last > first:
            kinds[i] = np.bincount(letters[ends[i] : words.ends[last - 1]], minlength=8)
            own = words.hashes[first:last]
            times = np.unique(own, return_counts=True)[1]
            distinct[i], most[i] = len(times), times.max()
            next_same[i] = np.count_nonzero(own[1:] == own[:-1])
    size = kinds.sum(1)
    return np.column_stack(
        [
            np.log1p(counts),
            np.log((size + 1) / (counts + 1)),
            *(_share(kinds[:, k], size) for k in (1, 2, 4, 5, 6)),
            _share(distinct, counts),
            _share(most, counts),
            _share(next_same, counts),
        ]
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "_text"):
            values = statistics(part["_text"])
            ends = pa.array(np.arange(part.num_rows + 1) * values.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield part.drop_columns(["_text"]).append_column("statistics", lists)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the shrunken covariances, and log weights."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Discriminant:
        """Covariances are shrunk towards the pooled one and its diagonal."""
        width = rows.shape[1]
        groups = [rows[labels == k] for k in (0, 1)]
        means = np.array([g.mean(0) for g in groups])
        inner = [(g - m).T @ (g - m) for g, m in zip(groups, means, strict=True)]
        pooled = sum(inner) / len(rows) + 1e-3 * np.eye(width)
        target = (pooled + np.diag(np.diag(pooled))) / 2
        factors, weights = [], []
        for group, own in zip(groups, inner, strict=True):
            trust = len(group) / (len(group) + width) * (1 - SHRINKAGE)
            root = np.linalg.cholesky(trust * own / len(group) + (1 - trust) * target)
            factors.append(np.linalg.inv(root))
            weights.append(np.log(len(group) / len(rows)) - np.log(np.diag(root)).sum())
        return cls(means, np.array(factors), np.array(weights))

    def score(self, statistics: Column) -> Column:
        """The probability of class 1 as a column expression over an array of statistics."""
        logs = []
        for mean, factor, weight in zip(self.means, self.factors, self.weights, strict=True):
            away = [statistics[j] - float(m) for j, m in enumerate(mean)]
            rows = [sum((away[j] * float(row[j]) for j in range(i + 1)), F.lit(0.0)) for i, row in enumerate(factor)]
            logs.append(F.lit(float(weight)) - sum((r * r for r in rows), F.lit(0.0)) / 2)
        return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), logs[0] - logs[1]))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the quality of every document from statistics of its whole text.

    Takes ``doc_id`` and ``text`` and labels with ``doc_id`` and ``quality`` (0
    or 1). The discriminant is fitted on at most ``FIT_ROWS`` labelled rows, none
    of them from the held-out fifth. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score``, higher for better texts, and ``text_key``, which
    tells rows with the same id apart. Null and empty texts
    are scored as texts without words. With fewer than two rows of either
    label, every score is the share of good rows, or 0.5 without labels.
    """
    described = docs.select("doc_id", text_key().alias("text_key"), F.col("text").alias("_text")).mapInArrow(
        _describe, "doc_id long, text_key binary, statistics array<double>"
    )
    described = stored(described, "text-statistics")
    known = bounded(learnable(labels, "quality", FOLDS, HELD_OUT), FIT_ROWS, "doc_id")
    rows = known.join(described.dropDuplicates(["doc_id"]), "doc_id").select("label", "statistics").toArrow()
    good = np.asarray(rows["label"])
    if min(np.count_nonzero(good == 0), np.count_nonzero(good == 1)) < 2:
        score = F.lit(float(good.mean()) if len(good) else 0.5)
    else:
        score = Discriminant.fit(np.array(rows["statistics"].to_pylist()), good).score(F.col("statistics"))
    held_out = F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False))
    return described.select("doc_id", held_out.alias("held_out"), score.alias("score"), "text_key")
