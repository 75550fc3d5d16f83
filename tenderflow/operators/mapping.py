"""Load specifications: field catalogs, field-id lookups and column mappings.

A load spec binds upload columns (``source``) to target field names
(``target``). For a custom object the names are looked up in the object's
field catalog, first match in catalog order winning. Catalogs and specs are
small dimensions: they do not grow with the notices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.reshape import _q
from tenderflow.functions.checks import require

CONTACT_ENTITY = "contact"
OBJECT_ENTITY = "custom_object"


def field_catalog_scan(catalog: DataFrame) -> DataFrame:
    """One row per catalog field: object_id, field_pos (0-based), field_id, name."""
    exploded = catalog.select("object_id", F.posexplode("fields").alias("field_pos", "_f"))
    return exploded.select(
        "object_id",
        F.col("field_pos").cast("int").alias("field_pos"),
        F.col("_f.id").alias("field_id"),
        F.col("_f.name").alias("name"),
    )


def spec_fields(specs: DataFrame) -> DataFrame:
    """One row per mapped field of every spec, in declaration order."""
    exploded = specs.select(
        "spec_id", "entity", "object_id", F.posexplode("fields").alias("field_pos", "_f")
    )
    return exploded.select(
        "spec_id",
        "entity",
        "object_id",
        F.col("field_pos").cast("int").alias("field_pos"),
        F.col("_f.source").alias("source"),
        F.col("_f.target").alias("target"),
    )


def first_field_ids(catalog: DataFrame) -> DataFrame:
    """The first id of every (object, name) in catalog order."""
    return (
        field_catalog_scan(catalog)
        .groupBy("object_id", "name")
        .agg(F.min(F.struct("field_pos", "field_id")).alias("_first"))
        .select("object_id", "name", F.col("_first.field_id").alias("field_id"))
    )


def resolve_field_ids(specs: DataFrame, catalog: DataFrame, spec_id: int) -> DataFrame:
    """Resolve every target name of one spec to its catalog field id.

    The job fails, rather than return partial rows, when a name is missing
    from the spec object's catalog (or the object or its fields are absent).
    """
    fields = spec_fields(specs.where(F.col("spec_id") == F.lit(spec_id)))
    ids = first_field_ids(catalog)
    joined = fields.join(
        ids,
        (fields["object_id"] == ids["object_id"]) & (fields["target"] == ids["name"]),
        "left",
    )
    message = F.concat(
        F.lit("spec "),
        F.lit(str(spec_id)),
        F.lit(": catalog object lacks field '"),
        F.coalesce(fields["target"], F.lit("<null>")),
        F.lit("'"),
    )
    return joined.where(require(ids["field_id"].isNotNull(), message)).select(
        fields["spec_id"], fields["source"], fields["target"], ids["field_id"]
    )


def require_resolved(specs: DataFrame, catalog: DataFrame, spec_id: int) -> dict[str, str]:
    """Resolve a spec on the driver, failing before any write if a name is missing.

    Returns ``{source: field_id}``; the mapping is bounded by the spec's size.
    """
    fields = spec_fields(specs.where(F.col("spec_id") == F.lit(spec_id)))
    ids = first_field_ids(catalog)
    rows = (
        fields.join(
            ids,
            (fields["object_id"] == ids["object_id"]) & (fields["target"] == ids["name"]),
            "left",
        )
        .select(fields["source"], fields["target"], ids["field_id"])
        .collect()
    )
    if not rows:
        raise ValueError(f"import spec {spec_id} is absent or maps no fields")
    missing = sorted(r.target for r in rows if r.field_id is None)
    if missing:
        raise ValueError(f"spec {spec_id}: catalog lacks mapped fields {missing}")
    return {r.source: r.field_id for r in rows}


def opportunity_import_definition(specs: DataFrame, catalog: DataFrame, spec_id: int) -> DataFrame:
    """The spec's key, rules and link, with each upload column bound to its field id."""
    resolved = resolve_field_ids(specs, catalog, spec_id)
    ids = resolved.groupBy("spec_id").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "field_id"))).alias("field_ids")
    )
    head = specs.where(F.col("spec_id") == F.lit(spec_id)).select(
        "spec_id",
        "object_id",
        "identifier",
        "update_rule",
        "link_source",
        "link_target",
        "link_case_sensitive",
    )
    return head.join(ids, "spec_id", "inner")


def contact_import_definition(specs: DataFrame, upload_columns: Sequence[str]) -> DataFrame:
    """Contact specs: key, multiple-match rule and the source -> target field map.

    Fails when the key is not one of the sources or a source is not an
    upload column.
    """
    allowed = F.array(*[F.lit(c) for c in upload_columns])
    sources = F.transform("fields", lambda f: f.getField("source"))
    ok = F.array_contains(sources, F.col("identifier")) & F.forall(
        "fields", lambda f: F.array_contains(allowed, f.getField("source"))
    )
    message = F.concat(
        F.lit("contact spec "), F.col("spec_id").cast("string"), F.lit(" maps unknown columns or key")
    )
    contact = specs.where(F.col("entity") == F.lit(CONTACT_ENTITY))
    return contact.where(require(F.coalesce(ok, F.lit(False)), message)).select(
        "spec_id",
        "identifier",
        "update_multiple_matches",
        F.map_from_entries(
            F.transform("fields", lambda f: F.struct(f.getField("source"), f.getField("target")))
        ).alias("field_map"),
    )


def spec_mapping(specs: DataFrame, spec_id: int) -> list[tuple[str, str]]:
    """The ``(source, target)`` pairs of one spec, in declaration order (driver side)."""
    rows = spec_fields(specs.where(F.col("spec_id") == F.lit(spec_id))).orderBy("field_pos").collect()
    if not rows:
        raise ValueError(f"import spec {spec_id} has no fields")
    return [(r.source, r.target) for r in rows]


def apply_field_mapping(
    df: DataFrame, mapping: Sequence[tuple[str, str]], sep: str = "_", order: str = "input"
) -> DataFrame:
    """Bind columns to target field names; unmapped columns are dropped.

    ``order`` is ``"input"`` (the upload's column order) or ``"spec"`` (the
    spec's declaration order). Dots in target names become ``sep`` so the
    result is easy to address.
    """
    targets = {s: t for s, t in mapping}
    missing = [s for s in targets if s not in df.columns]
    if missing:
        raise ValueError(f"mapped columns not in the upload: {missing}")
    sources = [s for s, _ in mapping] if order == "spec" else [c for c in df.columns if c in targets]
    return df.select(*[F.col(_q(c)).alias(targets[c].replace(".", sep)) for c in sources])


def _norm_name(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def catalog_missing_fields(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every object spec, the mapped names its catalog lacks, with near misses.

    A near miss is the smallest catalog name of the object that equals the
    target after trimming white space and lower-casing both.
    """
    fields = spec_fields(specs.where(F.col("entity") == F.lit(OBJECT_ENTITY)))
    names = field_catalog_scan(catalog).select("object_id", "name")
    exact = names.distinct()
    missing = fields.join(
        exact,
        (fields["object_id"] == exact["object_id"]) & (fields["target"] == exact["name"]),
        "left_anti",
    )
    near = names.groupBy("object_id", _norm_name(F.col("name")).alias("_norm")).agg(
        F.min("name").alias("near_miss")
    )
    return (
        missing.withColumn("_norm", _norm_name(F.col("target")))
        .join(near, ["object_id", "_norm"], "left")
        .select("spec_id", "target", "near_miss")
    )
