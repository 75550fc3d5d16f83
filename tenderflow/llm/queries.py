"""Corpus jobs over a table folder, one per operator.

Each takes a session and a folder with the tables ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``, and returns numbers and digests
instead of texts; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.decontamination import benchmark_hits
from tenderflow.llm.languages import page_languages
from tenderflow.llm.near_duplicates import near_duplicates
from tenderflow.llm.neighbours import nearest_neighbours
from tenderflow.llm.packing import pack_documents
from tenderflow.llm.quality import quality_scores
from tenderflow.llm.ranked_search import best_documents
from tenderflow.llm.repeated_passages import remove_repeated_passages
from tenderflow.llm.secrets import find_secrets
from tenderflow.llm.toxicity import toxicity_scores
from tenderflow.llm.web_archives import read_packages, write_packages
from tenderflow.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one that stays."""
    return near_duplicates(_table(spark, folder, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words repeated passages take from each document, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("benchmark.hit_words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("benchmark.item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        n_hit.alias("n_hit"),
        F.size("benchmark.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through packaged web archives, without its payload."""
    records = read_packages(spark, write_packages(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, learned from the documents with a known one."""
    return page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every key-like string of every document and whether it is a secret, by digest."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("sha256"), "score", "is_secret")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each."""
    white = whiten(_table(spark, folder, "embeddings"))
    parts = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
