"""Training folds, bounded samples and scores shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """The fold of a document, from a checksum of its id; null ids are in none."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def learnable(labels: DataFrame, column: str, folds: int, held_out: int) -> DataFrame:
    """One label per document outside the held-out fold; of several, the larger counts."""
    known = labels.where(F.col(column).isin(0, 1)).where(fold(folds) != held_out)
    return known.groupBy("doc_id").agg(F.max(column).alias("label"))


def bounded(frame: DataFrame, rows: int, *by: str) -> DataFrame:
    """At most ``rows`` rows, those with the smallest hash of their columns ``by``.

    Only hashes from a range that holds about four times as many rows are put in
    order, so the task that does so reads no more however large the table is.
    """
    number = F.xxhash64(*by)
    top = min(2**64 - 1, 4 * rows * 2**64 // max(frame.count(), 1)) - 2**63
    return frame.where(number <= F.lit(top)).orderBy(number, *by).limit(rows)


def bounded_each(frame: DataFrame, rows: int, group: str, *by: str) -> DataFrame:
    """At most ``rows`` rows of each value of ``group``, chosen as in ``bounded``."""
    number = F.xxhash64(*by)
    sizes = frame.groupBy(group).agg(F.count("*").alias("_size"))
    near = frame.join(F.broadcast(sizes), group).where((number / F.lit(2.0**64) + 0.5) * F.col("_size") <= 4 * rows)
    place = F.row_number().over(Window.partitionBy(group).orderBy(number, *by))
    return near.withColumn("_place", place).where(F.col("_place") <= rows).select(frame.columns)
