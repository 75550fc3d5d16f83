"""Reading the landed tables with explicit schemas.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Schemas are always given, never inferred, so a column
that is missing from the data arrives as null instead of breaking the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenderflow.schemas import TABLE_SCHEMAS
from tenderflow.session import fresh_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table that a job keeps; it is empty until the job first writes."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table into a new shared folder and read it back, so that it is computed once and its size is known."""
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "notices")


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")
