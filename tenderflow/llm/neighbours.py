"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample of the vectors; every vector is then
placed in one leaf of each tree. A query walks all trees through one priority
queue, nearest region first, and the vectors in the leaves it reaches are
ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.labelled import bounded
from tenderflow.llm.tables import spread_join, stored

TREES = 16
SAMPLE_ROWS = 8192
LEAF_ROWS = 64
# A query stops when the leaves it has reached hold as many vectors, counted once
# per tree, as this share of the table, and no fewer than LEAST_REACHED.
# Embeddings with less structure need a larger share.
SEARCH_SHARE = 1.0
LEAST_REACHED = 16_000
PART_ROWS = 4096


@dataclass
class Forest:
    """Nodes of all trees: a direction and threshold, and two children, or -1 in a leaf."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    roots: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 5) -> Forest:
        """Split at the median along the line through two random vectors of a node."""
        rng = np.random.default_rng(seed)
        directions, thresholds, children, roots = [], [], [], []
        for _ in range(TREES):
            roots.append(len(children))
            children.append([-1, -1])
            todo = [(roots[-1], np.arange(len(sample)))]
            while todo:
                node, rows = todo.pop()
                direction, threshold = np.zeros(sample.shape[1]), 0.0
                if len(rows) > LEAF_ROWS:
                    one, other = sample[rng.choice(rows, 2, replace=False)]
                    direction = (one - other) / np.linalg.norm(one - other)
                    places = sample[rows] @ direction
                    threshold = float(np.median(places))
                    sides = rows[places <= threshold], rows[places > threshold]
                    if len(sides[1]):
                        children[node] = [len(children), len(children) + 1]
                        todo += zip(children[node], sides, strict=True)
                        children += [[-1, -1], [-1, -1]]
                directions.append((node, direction, threshold))
        directions.sort(key=lambda d: d[0])
        thresholds = np.array([d[2] for d in directions])
        return cls(np.array([d[1] for d in directions]), thresholds, np.array(children), roots)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        nodes = np.tile(self.roots, (len(vectors), 1))
        while (inner := self.children[nodes, 0] >= 0).any():
            row, tree = np.nonzero(inner)
            node = nodes[row, tree]
            right = np.einsum("ij,ij->i", vectors[row], self.directions[node]) > self.thresholds[node]
            nodes[row, tree] = self.children[node, right.astype(int)]
        return nodes

    def search(self, vector: np.ndarray, sizes: dict[int, int], wanted: float) -> list[int]:
        """Leaves by distance to their region until they hold ``wanted`` vectors."""
        margins = self.directions @ vector - self.thresholds
        queue = [(0.0, root) for root in self.roots]
        found, held = [], 0
        while queue and held < wanted:
            far, node = heapq.heappop(queue)
            left, right = self.children[node]
            if left < 0:
                found.append(node)
                held += sizes.get(node, 0)
            else:
                heapq.heappush(queue, (max(far, margins[node]), left))
                heapq.heappush(queue, (max(far, -margins[node]), right))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1)


def _place(forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(_matrix(batch["vector"]))
                row = pa.array(np.repeat(np.arange(batch.num_rows), TREES))
                yield batch.take(row).append_column("leaf", pa.array(leaves.ravel()))

    return run


def _walk(forest, sizes: dict[int, int], wanted: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [forest.value.search(v, sizes, wanted) for v in _matrix(part["vector"])]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield part.take(row).append_column("leaf", pa.array(np.concatenate(found).astype(np.int64)))

    return run


def _rank(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest vectors of one leaf for each query that reached it."""

    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
        if queries.num_rows and points.num_rows:
            vectors = _matrix(points["vector"].combine_chunks())
            ids = points["vec_ids"].to_pylist()
            least = np.array([i[0] for i in ids])
            asked = _matrix(queries["vector"].combine_chunks())
            for query, vector in zip(queries["query"].to_pylist(), asked, strict=True):
                away = np.sqrt(np.square(vectors - vector).sum(1))
                for k in np.lexsort((least, away))[:count]:
                    out["query"] += [query] * len(ids[k])
                    out["vec_id"] += ids[k]
                    out["score"] += [away[k]] * len(ids[k])
        return pa.table(out, pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return run


def _usable(vector: str, size: int) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == size) & ~odd & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The nearest vectors of each query by Euclidean distance, without the query itself.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance; ties go to the smaller ``vec_id``. Vectors that are null or zero,
    hold null or non-finite numbers, or differ in length from most others take
    no part, nor do rows without an id. Repeated rows count once. Equal vectors
    are searched as one, so a very common vector costs no more than any other.
    """
    size = vectors.where("size(embedding) > 0").agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    usable = [
        t.select("vec_id", F.col("embedding").alias("vector")).where("vec_id is not null").where(_usable("vector", size)).distinct()
        for t in (vectors, queries)
    ]
    # One id more than asked for, since the query's own is left out at the end.
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = usable[0].withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count + 1)
    points = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    asked = stored(usable[1].select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")

    context = vectors.sparkSession.sparkContext
    sample = bounded(points.select("vector"), SAMPLE_ROWS, "vector").toArrow()["vector"].combine_chunks()
    forest = context.broadcast(Forest.fit(_matrix(sample) if len(sample) else np.zeros((0, max(size, 1)))))
    placed = stored(points.mapInArrow(_place(forest), "vector array<float>, vec_ids array<long>, leaf long"), "leaves")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().toLocalIterator()}
    wanted = max(SEARCH_SHARE * sum(sizes.values()) / TREES, LEAST_REACHED)
    reached = asked.mapInArrow(_walk(forest, sizes, wanted), "vector array<float>, query long, leaf long")

    # Leaves with many vectors are searched in parts.
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    copies = parts.select("leaf", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    reached = reached.join(F.broadcast(copies), "leaf").select("leaf", "part", "query", "vector")
    placed = placed.join(F.broadcast(parts), "leaf").select(
        "leaf", F.expr("pmod(xxhash64(vec_ids), parts)").alias("part"), "vec_ids", "vector"
    )
    near = reached.groupBy("leaf", "part").cogroup(placed.groupBy("leaf", "part"))
    near = near.applyInArrow(_rank(count + 1), "query long, vec_id long, score double").distinct()
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1)
    near = near.groupBy("query").agg(F.collect_list(F.struct("score", "vec_id")).alias("near"))

    named = spread_join(usable[1], asked, ["vector"]).select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.array_sort(F.filter("near", lambda n: n["vec_id"] != F.col("query_id"))), 1, count)
    found = spread_join(named, near, ["query"]).select("query_id", F.posexplode(others).alias("rank", "near"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
