"""Whitening of embeddings with distributed block matrices.

Entries are rounded down to whole steps of 1/256, so counts, sums and distances
are exact. The mean and covariance are those of the different vectors, each
counted once. Blocks of centred rows are multiplied by their transpose for the
covariance, whose eigenvectors are found locally, and all rows are multiplied
by the whitening matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.tables import stored

STEPS = 256
BLOCK_ROWS = 1024
# Blocks are numbered within their partition, up to so many.
PARTITION_BLOCKS = 1 << 14
# Blocks that one task multiplies at a time.
TASK_BLOCKS = 32
BLOCKS = "block int, vec_ids array<long>, deviations array<decimal(38,0)>, centred binary"


def whole_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, without vectors that are null or hold null or non-finite entries.

    Vectors take part if they are as long as most are; of lengths equally common, the longest counts.
    """

    def odd(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    usable = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", odd) & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count()
    size = sizes.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return usable.where(F.size("embedding") == F.lit(size)).select("vec_id", steps.alias("steps"))


def _blocks(count: int, sums: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put rows into numbered blocks, centred, with zeros where the last one has no more rows."""
    size = len(sums)

    def block(number: int, ids: pa.Array, steps: np.ndarray) -> pa.RecordBatch:
        scaled = steps * count - sums  # times the count, in whole numbers
        if size * float(np.abs(scaled).max()) ** 2 >= 2.0**63:
            scaled = scaled.astype(object)
        centred = np.zeros((BLOCK_ROWS, size))
        centred[: len(steps)] = steps - sums / count
        columns = [
            pa.array([number], pa.int32()),
            pa.array([ids.to_pylist()], pa.list_(pa.int64())),
            pa.array([[int(d) for d in (scaled * scaled).sum(axis=1)]], pa.list_(pa.decimal128(38, 0))),
            pa.array([centred.tobytes("F")], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "vec_ids", "deviations", "centred"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() * PARTITION_BLOCKS, []
        held = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - held)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                held += part.num_rows
                if held == BLOCK_ROWS:
                    yield whole(number, waiting)
                    number, waiting, held = number + 1, [], 0
                    if number % PARTITION_BLOCKS == 0:
                        raise ValueError(f"a partition holds more than {PARTITION_BLOCKS * BLOCK_ROWS} vectors")
        if held:
            yield whole(number, waiting)

    def whole(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        steps = rows["steps"].combine_chunks()
        return block(number, rows["vec_id"].combine_chunks(), steps.flatten().to_numpy().reshape(-1, size))

    return run


def _matrix(blocks: DataFrame, size: int) -> BlockMatrix:
    """A stored table of blocks as a block matrix with ``size`` columns."""
    rows = blocks.select("block", "centred").rdd.map(
        lambda b: ((b[0], 0), DenseMatrix(BLOCK_ROWS, size, np.frombuffer(b[1])))
    )
    return BlockMatrix(rows, BLOCK_ROWS, size)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> np.ndarray:
    """``left`` times ``right``, a small matrix, with the sums over the blocks split over tasks.

    Without splits, all blocks of such a product would meet in one task. Spark's
    Python class has no argument for them, so the Scala method is called.
    """
    model = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project every vector on the first components of all, scaled to a variance of 1.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are
    null, empty or of another length than most, or hold null or non-finite
    entries, take no part. Rows are kept as often as they occur, but count once for the
    mean and covariance. An empty table gives an empty result.

    Returns ``vec_id``, ``n`` (how many different vectors there are), ``deviation``
    (the squared distance from the mean in steps, times ``n`` squared, exact),
    ``whitened`` (one number for each component; null for a component without
    variance), ``explained`` (the share of each component in the variance) and
    ``identity_error`` (the largest difference between the covariance of the
    result and the identity).
    """
    rows = stored(whole_steps(vectors), "embedding-steps")
    distinct = stored(rows.select(F.lit(None).cast("long").alias("vec_id"), "steps").distinct(), "distinct-steps")
    first = distinct.first()
    size = len(first["steps"]) if first else 1
    count, *sums = distinct.agg(F.count("*"), *(F.sum(F.col("steps")[i]) for i in range(size))).first()
    if not count:
        shape = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], shape)
    to_blocks = _blocks(count, np.array(sums))
    fit = stored(distinct.mapInArrow(to_blocks, BLOCKS), "centred-distinct")
    centred = _matrix(fit, size)
    splits = max(1, -(-fit.count() // TASK_BLOCKS))
    covariance = _product(centred.transpose(), centred, splits) / count
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    top, total = values[order], np.trace(covariance)
    varied = top > 1e-12 * max(total, 1e-300)
    scaled = directions[:, order] / np.sqrt(np.where(varied, top, np.inf))
    context = vectors.sparkSession.sparkContext
    whitening = BlockMatrix(
        context.parallelize([((0, 0), DenseMatrix(size, len(order), scaled.ravel("F")))], 1), size, len(order)
    )

    white = centred.multiply(whitening)
    identity = _product(white.transpose(), white, splits) / count
    error = float(np.abs(identity - np.diag(varied.astype(float))).max())

    every = stored(rows.mapInArrow(to_blocks, BLOCKS), "centred-rows")
    projected = _matrix(every, size).multiply(whitening).blocks
    shape = "block int, numbers array<double>"
    projected = vectors.sparkSession.createDataFrame(projected.map(lambda b: (b[0][0], b[1].values.tolist())), shape)
    placed = every.select("block", "vec_ids", "deviations").join(projected, "block")
    pairs = F.arrays_zip("vec_ids", "deviations")
    placed = placed.select("numbers", F.posexplode(pairs).alias("place", "row"))
    whitened = [
        F.get("numbers", F.col("place") + k * BLOCK_ROWS) if varied[k] else F.lit(None).cast("double")
        for k in range(len(order))
    ]
    explained = [float(v) for v in top / total] if total > 0 else [0.0] * len(order)
    return placed.select(
        F.col("row.vec_ids").alias("vec_id"),
        F.lit(count).cast("long").alias("n"),
        F.col("row.deviations").alias("deviation"),
        F.array(*whitened).alias("whitened"),
        F.array(*map(F.lit, explained)).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
