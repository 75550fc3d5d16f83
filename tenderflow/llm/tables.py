"""Stored intermediate tables, joins for hot keys and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.session import fresh_folder

SPREAD = 16


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def text_key() -> Column:
    """A digest of ``text`` that tells rows with the same id apart; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def spread_join(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per key, with each key spread over several tasks.

    The rows of a hot key are dealt over ``SPREAD`` tasks by their content, and
    the small side is repeated for each of them. Null keys match nothing.
    """
    part = F.pmod(F.xxhash64(*many.columns), F.lit(SPREAD)).cast("int")
    copies = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return many.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``a``-``b``.

    Returns ``node`` and ``component``, the smallest node reachable, for every
    node with a link. Alternates two steps that hang each node's neighbours on
    its smallest neighbour until only stars are left; the number of rounds
    grows with the logarithm of the longest path.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = spread_join(both, low, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        rest = spread_join(hung, low, ["a"]).where("b != m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        links = stored(rest.union(low).distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
