"""Assertions evaluated inside a plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require(condition: Column, message: Column | str) -> Column:
    """A predicate that is true where ``condition`` holds and fails the job elsewhere.

    Used in ``where`` so the check runs wherever the rows are evaluated and
    cannot be pruned away like an unused column.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(True)).otherwise(F.raise_error(msg))
