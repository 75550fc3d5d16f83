"""Generic reshaping operators on small frames built here."""

from pyspark.sql import types as T

from tenderflow.operators.reshape import (
    conform_schema,
    explode_contacts,
    flatten_struct,
    type_rank,
    underscored,
)


def _nested(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("addr", T.StructType([T.StructField("zip", T.StringType()), T.StructField("geo", T.StructType([T.StructField("lat", T.StringType())]))])),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame([(1, ("00501", ("40.8",)), ["a"]), (2, None, None)], schema)


def test_flatten_walks_to_leaves_and_keeps_arrays(spark):
    flat = flatten_struct(_nested(spark))
    assert flat.columns == ["id", "addr.zip", "addr.geo.lat", "tags"]
    rows = flat.collect()
    assert tuple(rows[0]) == (1, "00501", "40.8", ["a"]) and tuple(rows[1]) == (2, None, None, None)
    assert flatten_struct(_nested(spark), name=underscored).columns[1] == "addr_zip"


def test_conform_drops_unknown_and_adds_typed_nulls(spark):
    df = spark.createDataFrame([("x", "junk")], "title string, extra string")
    out = conform_schema(df, [("title", T.StringType()), ("naicsCode", T.StringType()), ("n", T.IntegerType())])
    assert out.columns == ["title", "naicsCode", "n"]
    assert out.schema["n"].dataType == T.IntegerType()
    assert tuple(out.first()) == ("x", None, None)


def test_explode_keeps_positions_and_skips_empty_arrays(spark):
    schema = "notice_id long, solicitationNumber string, pointOfContact array<struct<type:string,email:string,phone:string,title:string,fullName:string>>"
    rows = [(1, "A", [("primary", "a@x", None, None, "A B"), ("secondary", None, None, None, None)]), (2, "B", []), (3, "C", None)]
    out = explode_contacts(spark.createDataFrame(rows, schema)).collect()
    assert [(r.notice_id, r.contact_pos, r.type) for r in out] == [(1, 0, "primary"), (1, 1, "secondary")]


def test_type_rank_order(spark):
    df = spark.createDataFrame([(p,) for p in "rpoksuag"], "ptype string")
    assert [r.k for r in df.select(type_rank("ptype").alias("k")).collect()] == [1, 2, 3, 4, 5, 6, 7, 0]
