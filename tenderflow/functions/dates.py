"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Text form of the day the feed is asked for: month/day/year, zero padded.
WINDOW_TEXT_FORMAT = "MM/dd/yyyy"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def previous_day(run_date: Column | str) -> Column:
    """The posting day a run requests: the day before the run date."""
    col = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.date_sub(col, 1)


def window_text(day: Column | str) -> Column:
    """A day written as MM/dd/yyyy, the form the feed's date filters take."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, WINDOW_TEXT_FORMAT)


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def batch_day_of(run_date: str | dt.date) -> dt.date:
    """The posting day a run on ``run_date`` loads."""
    return as_date(run_date) - dt.timedelta(days=1)
