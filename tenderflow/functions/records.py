"""Row-to-text functions used by the sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_record(columns: Sequence[str]) -> Column:
    """One JSON object per row with every key present; nulls are written as null.

    Spark's ``to_json`` drops null fields by default, which would make a
    missing value indistinguishable from a missing field at the target.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}
    )


def to_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Serialise each row of ``df`` as one JSON object in column ``json``.

    With ``key``, that column is kept beside the text so records can be traced.
    """
    rec = json_record(df.columns).alias("json")
    return df.select(F.col(key), rec) if key else df.select(rec)


def stringify(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Cast every column to text, writing ``null_token`` for missing values.

    Empty strings stay empty. Without a token, nulls stay null.
    """
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`").cast("string")
        if null_token is not None:
            c = F.coalesce(c, F.lit(null_token))
        cols.append(c.alias(name))
    return df.select(*cols)
