"""Reshaping operators: flatten, explode, conform and rank."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderflow.schemas import REQUESTED_PTYPES


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dotted(parent: str, child: str) -> str:
    return f"{parent}.{child}"


def underscored(parent: str, child: str) -> str:
    return f"{parent}_{child}"


def flatten_struct(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    name: Callable[[str, str], str] = dotted,
) -> DataFrame:
    """Replace struct columns by one column per leaf field, in schema order.

    Nested structs are walked to their leaves; arrays stay whole. ``name``
    builds each leaf's name from its parent's name and its own (dotted by
    default, as a JSON normaliser would name them). A null struct gives nulls.
    """
    wanted = set(columns) if columns is not None else None
    out: list[Column] = []

    def walk(expr: Column, label: str, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(expr.getField(f.name), name(label, f.name), f.dataType)
        else:
            out.append(expr.alias(label))

    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType) and (wanted is None or f.name in wanted):
            walk(F.col(_q(f.name)), f.name, f.dataType)
        else:
            out.append(F.col(_q(f.name)))
    return df.select(*out)


def explode_contacts(
    notices: DataFrame,
    carry: Sequence[str] = ("notice_id", "solicitationNumber"),
    array_col: str = "pointOfContact",
    pos_col: str = "contact_pos",
) -> DataFrame:
    """One row per element of a contact array, with the parent's ``carry`` columns.

    Positions come from ``posexplode`` (0-based), so feed order survives as
    data. A null or empty array gives no rows. Parent columns that share a name
    with a contact field (``title``, ``type``) must not be carried.
    """
    element = notices.schema[array_col].dataType.elementType
    exploded = notices.select(
        *[F.col(_q(c)) for c in carry], F.posexplode(F.col(_q(array_col))).alias(pos_col, "_element")
    )
    return exploded.select(
        *[F.col(_q(c)) for c in carry],
        F.col(pos_col),
        *[F.col("_element").getField(f.name).alias(f.name) for f in element.fields],
    )


def conform_schema(df: DataFrame, schema: T.StructType | Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Project ``df`` onto a fixed column list: unknown columns are dropped,
    absent ones added as typed nulls, present ones cast to the declared type."""
    fields = schema.fields if isinstance(schema, T.StructType) else [T.StructField(n, t) for n, t in schema]
    present = set(df.columns)
    return df.select(
        *[
            (F.col(_q(f.name)).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields
        ]
    )


def type_rank(col: str | Column = "ptype", order: Sequence[str] = REQUESTED_PTYPES) -> Column:
    """1-based position of a notice type in the run's order (0 if absent)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(p) for p in order]), c).cast("int")
