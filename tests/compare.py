"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    return [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, f"{len(a)} vs {len(b)} rows; only left {only_a}; only right {only_b}"


def json_equal(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
