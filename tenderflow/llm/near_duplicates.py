"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingle hashes gives two signature values, the minimum
and the maximum, so 64 permutations fill a signature of 128 values. Documents
that agree on one band of four values are compared on their full shingle sets.
At a similarity of 0.75 a pair misses all 32 bands with a probability below 1e-5.
It would be up to 1e-4 for short texts, where minimum and maximum depend on each
other. So these are also compared if they share one of their first shingles in a
fixed order, which similar sets always do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.tables import components, spread_join, stored, text_key
from tenderflow.llm.words import Words, chunks, mix

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BANDS = 32
MIN_PERCENT = 75
# Of 128 values, 96 agree on average at a similarity of 0.75; fewer than 72 do in 1 of 10**6 pairs.
MIN_AGREEING = 72
# Pairs with a set of up to 16 shingles are always found; the other may have a third more.
SHORT_SET = 21
BLOCK = 256
NUMBERS = ["node", "component", "n_shingles", "signature"]
SIGNED = "doc_id long, text_key binary, n_shingles long, set_key binary, signature array<long>, first_shingles array<long>"

_FACTORS = np.random.default_rng(11).integers(1, 2**63, (2, PERMUTATIONS), dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text of fewer than five words has one shingle, its whole word sequence.
    """
    words = Words(texts, lower=True)
    windows = words.windows(SHINGLE_WORDS)
    sets = []
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            places = np.arange(1, end - start + 1, dtype=np.uint64)
            sets.append(mix(np.array([mix(words.hashes[start:end] * places + places).sum()])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit number per band for each non-empty set, made of four 16-bit values."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.zeros((len(sets), 2 * PERMUTATIONS), np.uint16)
    for k, (factor, shift) in enumerate(_FACTORS.T):
        order = shingles * (factor * np.uint64(2) + np.uint64(1)) + shift
        values[:, 2 * k] = mix(np.minimum.reduceat(order, starts))
        values[:, 2 * k + 1] = mix(np.maximum.reduceat(order, starts))
    return values.view(np.int64)


def first_shingles(shingles: np.ndarray) -> np.ndarray:
    """The least shingles of a short set; two sets similar enough have one of these in common."""
    size = len(shingles)
    if size > SHORT_SET:
        return shingles[:0].view(np.int64)
    return shingles[: size - -(-MIN_PERCENT * size // 100) + 1 if size else 0].view(np.int64)


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    merged = np.sort(np.concatenate([one, other]))
    both = np.count_nonzero(merged[1:] == merged[:-1])
    return bool(100 * both >= MIN_PERCENT * (len(merged) - both))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            sets = shingle_sets(part["text"])
            full = [s for s in sets if len(s)]
            bands = signatures(full).ravel() if full else np.zeros(0, np.int64)
            ends = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["text_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands)),
                    pa.array([first_shingles(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature", "first_shingles"],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text_a"):
            keep = map(_similar, shingle_sets(part["text_a"]), shingle_sets(part["text_b"]))
            yield part.select(["a", "b"]).filter(pa.array(list(keep)))


def _short_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets cut to 32 bits: they can only make two texts look more alike."""
    for batch in batches:
        for part in chunks(batch):
            sets = [np.sort(s.astype(np.uint32)).tobytes() for s in shingle_sets(part["text"])]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, pa.binary())], ["node", "shingles"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from two blocks of one bucket that are similar by signature and short sets.

    A pair that shares several bands is given by the first of them only, and one that
    shares a first shingle only if it shares no band.
    """
    for batch in batches:
        for row in batch.to_pylist():
            one, other = ({k: np.array([m[k] for m in row[side]]) for k in NUMBERS} for side in ("one", "other"))
            same = one["signature"][:, None, :] == other["signature"][None, :, :]
            short = row["band"] == BANDS
            first = ~same.any(2) if short else same.argmax(2) == row["band"]
            apart = one["component"][:, None] != other["component"][None, :]
            if row["within"]:
                apart &= one["node"][:, None] < other["node"][None, :]
            small = np.minimum(one["n_shingles"][:, None], other["n_shingles"][None, :])
            large = np.maximum(one["n_shingles"][:, None], other["n_shingles"][None, :])
            i, j = np.nonzero(first & apart & (100 * small >= MIN_PERCENT * large))
            values = one["signature"].view(np.uint16)[i] == other["signature"].view(np.uint16)[j]
            likely = np.flatnonzero((values.sum(1) >= MIN_AGREEING) | short)
            sets = [[np.frombuffer(m["shingles"], np.uint32) for m in row[side]] for side in ("one", "other")]
            keep = [k for k in likely if _similar(sets[0][i[k]], sets[1][j[k]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one["node"][i[keep]], pa.int64()), pa.array(other["node"][j[keep]], pa.int64())], ["a", "b"]
            )


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a shingle-set similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links), ``kept`` (the document is that one) and
    ``text_key``, which tells rows with the same id apart.
    Null and blank texts have no shingles and stay alone; texts of fewer than
    five words match only the same words. Repeated rows are one group. A null
    ``doc_id`` is kept and its component is null unless a linked row has an id.

    Equal shingle sets are first folded into one class. Every class is compared
    with the most popular class of each of its buckets; what these comparisons
    leave in different components is then compared pair by pair, so a large
    group of near copies costs little more than its size.
    """
    named = docs.select("doc_id", text_key().alias("text_key"), "text")
    signed = stored(named.mapInArrow(_sign, SIGNED), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(
        first, F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        F.first("first_shingles").alias("first_shingles"),
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    bucket = ["band", "value"]
    members = classes.select("node", "n_shingles", F.posexplode("signature").alias(*bucket))
    short = classes.select("node", "n_shingles", F.lit(BANDS).alias("band"), F.explode("first_shingles").alias("value"))
    members = members.union(short)
    shared = members.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    members = stored(spread_join(members, shared, bucket), "bucket-members")
    popular = members.groupBy("node").agg(F.sum("size").alias("popularity"))
    members = members.join(popular, "node")
    centres = members.groupBy(*bucket).agg(F.max(F.struct("popularity", "node", "n_shingles")).alias("centre"))
    stars = (
        spread_join(members, centres, bucket)
        .where("node != centre.node")
        .where(f"100 * least(n_shingles, centre.n_shingles) >= {MIN_PERCENT} * greatest(n_shingles, centre.n_shingles)")
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
    )
    wanted = popular.join(classes, "node").select("node", "first.doc_id", "first.text_key")
    texts = named.join(wanted, (named["doc_id"].eqNullSafe(wanted["doc_id"])) & (named["text_key"] == wanted["text_key"]))
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]), "compared-texts")
    links = stored(_linked(stars, texts), "star-links")

    groups = components(links)
    placed = (
        members.select(*bucket, "node", "size")
        .join(groups, "node", "left")
        .join(classes.select("node", "n_shingles", "signature"), "node")
        .withColumn("component", F.coalesce("component", "node"))
    )
    open_buckets = placed.groupBy(*bucket).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = spread_join(placed, open_buckets, bucket)
    sets = texts.join(placed.select("node").distinct(), "node").mapInArrow(_short_sets, "node long, shingles binary")
    blocks = (
        placed.join(sets, "node")
        .withColumn("block", F.expr(f"pmod(xxhash64(node), ceil(size / {BLOCK}))"))
        .groupBy(*bucket, "block")
        .agg(F.collect_list(F.struct(*NUMBERS, "shingles")).alias("rows"))
    )
    blocks = stored(blocks, "bucket-blocks")
    facing = blocks.select(*bucket, F.col("block").alias("block_b"), F.col("rows").alias("other"))
    facing = blocks.withColumnRenamed("rows", "one").join(facing, bucket).where("block <= block_b")
    likely = facing.select("band", (F.col("block") == F.col("block_b")).alias("within"), "one", "other")
    rest = stored(likely.mapInArrow(_likely, "a long, b long"), "likely-pairs")
    links = links.union(_linked(rest, texts))

    groups = components(links)
    named_groups = (
        classes.join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("set_key", "component", "first.doc_id")
    )
    lowest = named_groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named_groups = spread_join(named_groups, lowest, ["component"]).select("set_key", "component_id")
    return spread_join(
        signed.select("doc_id", "text_key", "n_shingles", "set_key"), named_groups, ["set_key"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("n_shingles") == 0).alias("kept"),
        "text_key",
    )
