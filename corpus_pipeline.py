"""Clean a document table and pack it for language-model training, stage by stage.

Each stage takes a session, the documents that the stage before it kept and the
folder with the other tables. All but the last return the columns of the
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.decontamination import benchmark_hits
from tenderflow.llm.near_duplicates import near_duplicates
from tenderflow.llm.packing import pack_documents
from tenderflow.llm.quality import quality_scores
from tenderflow.llm.secrets import find_secrets, mask_secrets
from tenderflow.llm.tables import stored, text_key

MIN_QUALITY = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rejected texts; other texts with the same id stay, as do rows without an id."""
    rejected = rejected.select("doc_id", F.col("text_key").alias("_text_key"))
    keyed = docs.withColumn("_text_key", text_key())
    return keyed.join(rejected, ["doc_id", "_text_key"], "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is too low. Rows without an id stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, quality_scores(docs, labels).where(f"score < {MIN_QUALITY}"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of repeated rows."""
    return _without(docs, near_duplicates(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("size(benchmark.hit_words) = 0").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return mask_secrets(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with related documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each result is stored and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
