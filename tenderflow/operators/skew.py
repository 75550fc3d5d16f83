"""Skew handling for by-value joins whose output fans out.

A join on a key shared by ``n`` rows on one side and ``m`` on the other emits
``n * m`` rows for that key. Adaptive execution splits shuffle partitions whose
*input* is large, but a fan-out key can be tiny on input and enormous on
output (a placeholder solicitation number listed by thousands of notices), so
it is invisible to run-time skew detection; nor does it split a join with an
aggregate. ``salted_join`` plans for the output instead: from per-key row
counts it picks how many buckets to cut each side of a hot key into, so that no
bucket emits more than ``rows_per_task`` rows. Each left row goes to one bucket
row-wise and is copied across the right side's buckets, and vice versa, so
every pair still meets exactly once.

The hot keys are looked up on both sides before these are split, and must not
meet in one task there either. So ``hot_keys`` stores them as a table first. It
holds few rows, and Spark knows its size: it is sent to all tasks where it is
small, and where it is not, Spark splits the rows of a hot key in the lookup as in
any skewed join. Nothing is collected, and every size of input runs the same plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.sources.tables import stored

DEFAULT_ROWS_PER_TASK = 1_000_000

_SA, _SB, _SI, _SJ = "_salt_a", "_salt_b", "_salt_i", "_salt_j"


def hot_keys(stats: DataFrame, rows: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The rows of ``stats`` whose count ``rows`` is more than one task should make, stored."""
    return stored(stats.where(F.col(rows) > rows_per_task), "hot-keys")


def fanout_buckets(
    stats: DataFrame,
    keys: Sequence[str],
    left_count: str,
    right_count: str,
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Bucket counts ``(_salt_a, _salt_b)`` for the keys whose join output is hot.

    ``stats`` holds one row per key with the row counts of both join sides, for all
    keys or, from ``hot_keys``, for those that may be hot.
    For a left outer join only the left side may be split (splitting the right
    would duplicate unmatched left rows), so ``_salt_b`` is 1.
    """
    nl = F.col(left_count).cast("long")
    nr = F.col(right_count).cast("long")
    out = nl * (F.greatest(nr, F.lit(1)) if how == "left" else nr)
    limit = F.lit(rows_per_task)
    side = max(1, math.isqrt(rows_per_task))
    hot = stats.where(out > limit).select(*keys, nl.alias("_nl"), nr.alias("_nr"), out.alias("_out"))
    by_output = F.ceil(F.col("_out") / limit)
    if how == "left":
        a = F.least(by_output, F.col("_nl"))
        b = F.lit(1)
    elif how == "inner":
        small_r = F.col("_nr") <= side
        small_l = F.col("_nl") <= side
        a = (
            F.when(small_r, F.least(by_output, F.col("_nl")))
            .when(small_l, F.lit(1))
            .otherwise(F.ceil(F.col("_nl") / F.lit(side)))
        )
        b = (
            F.when(small_r, F.lit(1))
            .when(small_l, F.least(by_output, F.col("_nr")))
            .otherwise(F.ceil(F.col("_nr") / F.lit(side)))
        )
    else:
        raise ValueError(f"unsupported join type for salting: {how}")
    return hot.select(
        *keys,
        F.greatest(a, F.lit(1)).cast("int").alias(_SA),
        F.greatest(b, F.lit(1)).cast("int").alias(_SB),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    buckets: DataFrame | None,
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``on``, splitting the hot keys of ``buckets``.

    ``left_id`` and ``right_id`` name columns that identify a row on each side;
    their hash picks the row's bucket, so a retried task re-creates exactly
    the same split. Without ``buckets`` this is a plain join.

    Both sides are hash-partitioned on the key and bucket into the session's
    number of partitions. Adaptive execution would otherwise coalesce the
    shuffle, because the join's *input* is small, and put all buckets of a hot
    key back into one task.
    """
    if buckets is None:
        return left.join(right, list(on), how)
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*on, _SI, _SJ]
    lhs = dealt(left, on, buckets, left_id, _SI, _SJ).repartition(parts, *keys)
    rhs = dealt(right, on, buckets, right_id, _SJ, _SI).repartition(parts, *keys)
    return lhs.join(rhs, keys, how).drop(_SI, _SJ)


def dealt(side: DataFrame, on: Sequence[str], buckets: DataFrame, row_id: Sequence[str], own: str, other: str) -> DataFrame:
    """One side of a salted join: each row in a bucket ``own``, repeated for every bucket ``other``."""
    counts = {_SI: F.coalesce(F.col(_SA), F.lit(1)), _SJ: F.coalesce(F.col(_SB), F.lit(1))}
    return (
        side.join(buckets, list(on), "left")
        .withColumn(own, F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), counts[own].cast("long")).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), counts[other] - 1)))
        .drop(_SA, _SB)
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` whose share of the non-null rows is at least ``min_share``.

    Returns ``(value, n, share)``, counted exactly.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    values = df.select(F.col(column).cast("string").alias("value")).where("value is not null")
    total = values.agg(F.count(F.lit(1))).scalar()
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / total).where(F.col("share") >= F.lit(min_share))
