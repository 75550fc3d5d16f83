"""Row filters of the daily run.

The feed applies the day, type and active filters on its side; on landed data
they are plain predicates that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.dates import as_date
from tenderflow.functions.text import has_at_sign
from tenderflow.schemas import REQUESTED_PTYPES


def posted_window(
    start: str | dt.date | None, end: str | dt.date | None, day_col: str = "batch_day"
) -> Column:
    """Whether the posting day lies in the window; a missing bound leaves that side open."""
    inside = F.lit(True)
    if start is not None:
        inside = F.col(day_col) >= F.lit(as_date(start))
    if end is not None:
        before = F.col(day_col) <= F.lit(as_date(end))
        inside = before if start is None else inside & before
    return inside


def filter_posted_window(
    df: DataFrame, start: str | dt.date, end: str | dt.date, day_col: str = "batch_day"
) -> DataFrame:
    """Keep rows whose requested posting day lies in ``[start, end]``."""
    return df.where(posted_window(start, end, day_col))


def filter_notice_type(
    df: DataFrame, ptypes: Sequence[str] = REQUESTED_PTYPES, col: str = "ptype"
) -> DataFrame:
    """Keep the requested notice types (the request's type, not the payload's)."""
    return df.where(F.col(col).isin(list(ptypes)))


def is_active(col: str = "active") -> Column:
    """Exactly ``Yes``; a null flag fails the filter (and the test is pushed to the scan)."""
    return F.col(col) == F.lit("Yes")


def filter_active(df: DataFrame, col: str = "active") -> DataFrame:
    """Keep notices whose flag is exactly ``Yes``."""
    return df.where(is_active(col))


def kept_notice(
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    ptypes: Sequence[str] = REQUESTED_PTYPES,
) -> Column:
    """The predicate of a run: posting window (optional), requested type, active."""
    cond = F.col("ptype").isin(list(ptypes)) & is_active()
    if start is not None or end is not None:
        cond = cond & posted_window(start, end)
    return cond


def filter_valid_email(df: DataFrame, col: str = "email") -> DataFrame:
    """Keep rows whose e-mail contains an at sign (null never passes)."""
    return df.where(has_at_sign(col))


def cap_per_batch(
    df: DataFrame,
    n: int = 1000,
    partition_by: Sequence[str] = ("batch_day", "ptype"),
    order_by: Sequence[str] = ("page_no", "page_pos", "notice_id"),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep at most the first ``n`` rows of each batch in feed order.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so even a huge batch ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
