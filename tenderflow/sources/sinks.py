"""Bulk-upload sinks: JSON array files of bounded size.

A bulk import endpoint takes a JSON array of records. Spark serialises the
records (``to_json`` with nulls kept), a short Python step joins them into
arrays, and Spark's text writer writes one array per file. Spark also commits
the files, so a failed or retried task leaves none behind, on any storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.records import json_record


def _joined(batch_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the records of each partition into arrays of at most ``batch_size``."""

    def array(records: list[str]) -> pa.RecordBatch:
        text, size = "[" + ",".join(records) + "]", len(records)
        return pa.RecordBatch.from_arrays([pa.array([text]), pa.array([size], pa.int32())], ["value", "records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[str] = []
        for batch in batches:
            waiting += batch.column(0).to_pylist()
            while len(waiting) >= batch_size:
                yield array(waiting[:batch_size])
                waiting = waiting[batch_size:]
        if waiting:
            yield array(waiting)

    return run


def write_json_arrays(df: DataFrame, folder: str, batch_size: int = 1000) -> DataFrame:
    """Write ``df`` as JSON array files of at most ``batch_size`` records into ``folder``.

    ``folder`` must not exist yet. Files of equal length share a subfolder
    ``records=<length>``; without rows there are no files. Returns one row per
    file, read back from the files: ``file_name`` (relative to the folder) and
    ``n_records``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    records = df.select(json_record(df.columns).alias("json"))
    (
        records.mapInArrow(_joined(batch_size), "value string, records int")
        .write.partitionBy("records")
        .option("maxRecordsPerFile", 1)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(folder)
    )
    files = df.sparkSession.read.schema("value string").text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("file_name"),
        F.json_array_length("value").alias("n_records"),
    )
