"""Whiten vectors: uncorrelated components of unit variance, by products of block matrices.

Centred rows become a distributed ``BlockMatrix``. Its product with its own transpose is
the scatter, whose few eigenvectors are found in one place. Multiplying the rows by the
whitening matrix projects them, again block by block.

For the scatter each task first reduces its rows to their triangular factor. That has the
same scatter and as many rows as there are dimensions, so hardly anything is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hourwise.operators.sizing import small_side, stored

BLOCK_ROWS = 1024
HALF = 1 << 32            # whole numbers travel as two halves, which doubles hold exactly
FLAT = 1e-12              # variance, as a share of the greatest, that counts as none

# A block as MLlib exchanges it with tables: its place and the matrix.
_PLACE = T.StructType([T.StructField("_1", T.LongType()), T.StructField("_2", T.LongType())])
MATRIX_BLOCK = T.StructType([T.StructField("_1", _PLACE), T.StructField("_2", MatrixUDT())])


def _block(number: int, values: np.ndarray) -> pa.RecordBatch:
    rows, columns = values.shape
    matrix = {"type": 1, "numRows": rows, "numCols": columns, "colPtrs": None, "rowIndices": None,
              "values": values.ravel(order="F"), "isTransposed": False}
    return pa.RecordBatch.from_pylist([{"_1": {"_1": number, "_2": 0}, "_2": matrix}],
                                      schema=to_arrow_schema(MATRIX_BLOCK))


def _matrix(blocks: DataFrame, rows_per_block: int, columns: int, count: int) -> BlockMatrix:
    java = callMLlibFunc("createBlockMatrix", blocks, rows_per_block, columns,
                         count * rows_per_block, columns)
    return BlockMatrix(java, rows_per_block, columns)


def _flat(values: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` numbers, from a column of lists or from one list's values."""
    if pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy().reshape(-1, width)


def _numbered_blocks(rows: DataFrame, vector: str, keep: list[str], size: int) -> DataFrame:
    """Rows packed by up to ``BLOCK_ROWS``, written out and numbered from 0 without gaps."""
    packed = T.StructType([T.StructField("rows", T.LongType()),
                           T.StructField("sums", T.ArrayType(T.DoubleType())),
                           T.StructField("values", T.ArrayType(T.DoubleType())),
                           T.StructField("kept", T.ArrayType(T.ArrayType(T.LongType())))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = _flat(part.column("vector"), size)
                yield pa.RecordBatch.from_pylist([{
                    "rows": len(part), "sums": values.sum(axis=0), "values": values.ravel(),
                    "kept": [part.column(name).to_pylist() for name in keep]}],
                    schema=to_arrow_schema(packed))

    table = stored(rows.select(F.col(vector).cast("array<double>").alias("vector"), *keep)
                   .mapInArrow(pack, packed).withColumn("id", F.monotonically_increasing_id()),
                   "vector-blocks").withColumn("task", F.shiftright("id", 33))
    # The upper bits of an id name the task that wrote it. There is one count for each task.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.groupBy("task").count().select(
        "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return table.join(small_side(starts), "task").withColumn(
        "number", F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1))


def _total(table: DataFrame, column: str) -> np.ndarray:
    """Element-wise sum of arrays of equal length."""
    sums = table.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).orderBy("pos")
    return np.array([row[1] for row in sums.collect()])


def _scatter(blocks: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all centred rows."""
    size = len(mean)

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, factor = None, np.zeros((0, size))
        for batch in batches:
            for at, values in zip(batch.column("number").to_pylist(), batch.column("values")):
                centred = _flat(values.values, size) - mean
                factor = np.linalg.qr(np.vstack([factor, centred]), mode="r")
                number = at if number is None else number
        if number is not None:
            yield _block(number, np.vstack([factor, np.zeros((size - len(factor), size))]))

    reduced = stored(blocks.select("number", "values").mapInArrow(factors, MATRIX_BLOCK), "factors")
    count = reduced.count()
    last = blocks.agg(F.max("number")).first()[0] + 1
    matrix = _matrix(reduced, size, size, last)
    # The last argument spreads the product over tasks; PySpark's own method lacks it.
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, math.isqrt(count) + 1)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def _project(blocks: DataFrame, mean: np.ndarray, axes: np.ndarray, keep: list[str]) -> DataFrame:
    """Centred rows times ``axes``, with the kept numbers, as a stored table."""
    size, found = axes.shape
    extra = 1 + 2 * len(keep)          # whether a row is real, and two halves of each number

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, values, kept in zip(batch.column("number").to_pylist(),
                                            batch.column("values"), batch.column("kept").to_pylist()):
                centred = _flat(values.values, size) - mean
                block = np.zeros((BLOCK_ROWS, size + extra))
                block[:len(centred), :size] = centred
                block[:len(centred), size] = 1
                for n, column in enumerate(kept):
                    halves = [(HALF, 0) if v is None else divmod(v, HALF) for v in column]
                    block[:len(centred), size + 1 + 2 * n:size + 3 + 2 * n] = halves
                yield _block(number, block)

    names = T.StructType([T.StructField(name, T.LongType()) for name in keep]
                         + [T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in batch.column(1).field("values"):
                block = values.values.to_numpy().reshape(found + extra, -1).T
                block = block[block[:, found] == 1]
                columns = []
                for n in range(len(keep)):
                    high, low = block[:, found + 1 + 2 * n:found + 3 + 2 * n].T.astype(np.int64)
                    none = high == HALF
                    columns.append(pa.array(np.where(none, 0, high) * HALF + low, mask=none))
                offsets = np.arange(len(block) + 1, dtype=np.int32) * found
                columns.append(pa.ListArray.from_arrays(offsets, block[:, :found].ravel()))
                yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(names))

    # Behind the axes, ones on the diagonal let the other columns pass unchanged.
    through = np.zeros((size + extra, found + extra))
    through[:size, :found] = axes
    through[size:, found:] = np.eye(extra)
    spark = blocks.sparkSession
    axes_block = spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*through.shape, through.ravel(order="F").tolist()))], 1)
    count = blocks.agg(F.max("number")).first()[0] + 1
    product = _matrix(blocks.select("number", "values", "kept").mapInArrow(centre, MATRIX_BLOCK),
                      BLOCK_ROWS, size + extra, count).multiply(
        BlockMatrix(axes_block, size + extra, found + extra))
    return stored(callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
                  .mapInArrow(rows, names), "whitened")


def _covariance(rows: DataFrame, count: int, size: int) -> np.ndarray:
    """Covariance of the arrays in column ``whitened``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            values = _flat(batch.column("whitened"), size)
            total, sums = total + values.T @ values, sums + values.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"parts": [np.concatenate([total.ravel(), sums])]})

    parts = _total(rows.select("whitened").mapInArrow(products, "parts array<double>"), "parts")
    mean = parts[size * size:] / count
    return parts[:size * size].reshape(size, size) / count - np.outer(mean, mean)


def whiten(rows: DataFrame, vector: str, keep: list[str], components: int) -> DataFrame:
    """Whitened coordinates of every row whose ``vector`` is whole.

    Components are numbered by falling variance; at most ``components`` are kept, and none
    without variance. Rows whose vector is null, or holds null or non-finite entries, are
    left out, as are those of another length than most. Repeated rows all count.

    Returns the columns ``keep`` (bigint, nulls allowed), ``whitened`` (array of double),
    and, equal in all rows, ``n`` (rows used), ``explained`` (each component's share of the
    whole variance) and ``identity_error`` (the largest entry by which the covariance of
    the result departs from the identity). Without rows or variance the result is empty.
    """
    names = ", ".join(f"`{name}` bigint" for name in keep)
    nothing = rows.sparkSession.createDataFrame(
        [], f"{names}, whitened array<double>, n bigint, explained array<double>, "
            "identity_error double")
    number = F.col(vector).cast("array<double>")
    whole = rows.where(F.col(vector).isNotNull() & F.forall(number, lambda v: F.coalesce(
        F.abs(v) < float("inf"), F.lit(False))))
    size = whole.groupBy(F.size(vector).alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    if size is None or size["size"] == 0:
        return nothing
    blocks = _numbered_blocks(whole.where(F.size(vector) == size["size"]), vector, keep,
                              size["size"])
    count = blocks.agg(F.sum("rows")).first()[0]
    mean = _total(blocks, "sums") / count
    variance, axes = np.linalg.eigh(_scatter(blocks, mean) / count)
    order = np.argsort(variance)[::-1][:components]
    # Nor does what rounding the mean leaves behind count as variance.
    rounding = (4 * np.finfo(float).eps * np.abs(mean).max()) ** 2
    order = order[variance[order] > max(FLAT * variance.max(), rounding)]
    if not len(order):
        return nothing
    found = _project(blocks, mean, axes[:, order] / np.sqrt(variance[order]), keep)
    error = np.abs(_covariance(found, count, len(order)) - np.eye(len(order))).max()
    shares = [float(v) for v in variance[order] / variance.sum()]
    return found.select(*keep, "whitened", F.lit(count).cast("bigint").alias("n"),
                        F.array(*map(F.lit, shares)).alias("explained"),
                        F.lit(float(error)).alias("identity_error"))
