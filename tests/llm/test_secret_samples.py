"""Secrets in hard cases: long texts, given findings, clashing names and large samples.

All credentials are made up for the test.
"""

import time

import pytest
from pyspark.sql import functions as F

from tenderflow.llm.secrets import CHARACTERS, SURROUNDINGS, candidates, find_secrets, mask_secrets, training_rows


def test_candidates_that_look_alike_do_not_leave_the_sample_together(spark):
    # A million candidates, but only six different rows of features.
    rows = spark.range(1_000_000).select(
        F.col("id").alias("doc_id"), F.lit(b"").alias("text_key"), F.lit(0).alias("place"), (F.col("id") % 2).cast("double").alias("label"),
        *[(F.col("id") % 3).cast("double").alias(c) for c in [*CHARACTERS, *SURROUNDINGS]],
    )
    counts = training_rows(rows).groupBy("label").agg(F.count("*").alias("n"), F.count_distinct(*CHARACTERS).alias("kinds"))
    assert {r.label: (r.n, r.kinds) for r in counts.collect()} == {0.0: (20_000, 3), 1.0: (20_000, 3)}


@pytest.mark.parametrize("part", ["my-token-", "token=", "secret/", "a", "token: '", "auth ", "key ", "=", "token\t"])
def test_time_grows_with_the_text(spark, part):
    docs = spark.createDataFrame([(1, part * (1_000_000 // len(part)))], "doc_id long, text string")
    start = time.monotonic()
    candidates(docs, ["the"]).agg(F.max("size")).collect()
    assert time.monotonic() - start < 20


def test_given_findings_teach_the_forest(spark):
    texts = [(k, f"colour = tint{k:02}{k * 7919 % 100:02}deadbeef0123 and shade: plain-words-only-here", "x", 1.0) for k in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, _id string, place double")
    found = find_secrets(docs).select("doc_id", "place", "value")
    labels = found.where("doc_id < 40").select("doc_id", "place", F.col("value").startswith("tint").cast("int").alias("label"))
    judged = find_secrets(docs, labels)
    assert {(r.value[:4], r.is_secret) for r in judged.where("doc_id >= 40").collect()} == {("tint", True), ("plai", False)}
    masked = mask_secrets(docs, judged)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.collect()} == {"colour = [secret] and shade: plain-words-only-here"}
