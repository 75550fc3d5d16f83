"""Versioned snapshot tables published through an append-only log.

Every load writes a complete new version into a fresh folder and only then
appends one row to the store's log. Readers resolve a dataset through the
log, so a version that is still being written, or whose job died, is never
seen, and no version is ever rewritten in place. Everything goes through
Spark's own writers, so the store works on any file system Spark can write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderflow.sources.tables import read_written

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


class SnapshotStore:
    """Datasets, each a chain of Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        # Versions this process published; the log stays the durable record.
        self._published: dict[str, tuple[int, str]] = {}

    def current(self, dataset: str) -> tuple[int, str] | None:
        """``(version, path)`` of the latest published version, or None."""
        if dataset in self._published:
            return self._published[dataset]
        row = (
            read_written(self.spark, self.log_path, _LOG_SCHEMA)
            .where(F.col("dataset") == dataset)
            .orderBy(F.col("version").desc())
            .select("version", "path")
            .limit(1)
            .collect()
        )
        return (row[0].version, row[0].path) if row else None

    def read(self, dataset: str, schema: T.StructType | None = None) -> DataFrame | None:
        cur = self.current(dataset)
        if cur is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(cur[1])

    def publish(self, dataset: str, df: DataFrame, note: str = "") -> tuple[str, int]:
        """Write ``df`` as the next version of ``dataset``; returns ``(path, rows)``.

        The row count is observed during the write, so the data is read once.
        """
        cur = self.current(dataset)
        version = (cur[0] if cur else 0) + 1
        path = f"{self.root}/{dataset}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        from pyspark.sql import Observation

        seen = Observation(f"rows_{dataset}_{version}_{uuid.uuid4().hex[:6]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(seen.get.get("rows", 0))
        entry = self.spark.createDataFrame(
            [(dataset, version, path, rows, dt.datetime.now(dt.timezone.utc), note)], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        self._published[dataset] = (version, path)
        return path, rows
