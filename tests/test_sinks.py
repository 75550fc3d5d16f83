"""Bulk JSON array sink: bounded files, every record once, nulls kept."""

import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException

from tenderflow.sources.sinks import write_json_arrays


def test_every_record_once_in_bounded_files(spark, scratch):
    rows = [(f"user{i}@example.org", None if i % 3 else f"Name {i}", "Zoë") for i in range(2345)]
    df = spark.createDataFrame(rows, "EmailAddress string, FirstName string, City string").repartition(3)
    report = write_json_arrays(df, f"{scratch}/out", batch_size=1000).collect()
    files = sorted(f for f in glob.glob(f"{scratch}/out/**", recursive=True) if os.path.isfile(f))
    assert {os.path.relpath(f, f"{scratch}/out") for f in files} == {r.file_name for r in report}
    seen = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            batch = json.load(fh)
        assert 1 <= len(batch) <= 1000
        seen.extend(batch)
    assert sum(r.n_records for r in report) == len(seen) == len(rows)
    assert sorted(r["EmailAddress"] for r in seen) == sorted(r[0] for r in rows)
    assert all(set(r) == {"EmailAddress", "FirstName", "City"} for r in seen)
    assert all(r["City"] == "Zoë" for r in seen)
    assert sum(1 for r in seen if r["FirstName"] is None) == sum(1 for r in rows if r[1] is None)


def test_no_rows_no_files(spark, scratch):
    df = spark.createDataFrame([], "a string")
    assert write_json_arrays(df, f"{scratch}/none").count() == 0
    assert os.listdir(f"{scratch}/none") == []


def test_folder_must_be_fresh(spark, scratch):
    os.makedirs(f"{scratch}/taken")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_json_arrays(spark.createDataFrame([("x",)], "a string"), f"{scratch}/taken")
