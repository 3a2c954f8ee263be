"""Whitening of embeddings: uncorrelated components of unit variance, from the leading principal axes.

The centred vectors become a block matrix of Spark MLlib. Its transpose times itself is the scatter of all
dimensions, small enough to be taken apart on the driver; the blocks times the whitening matrix are the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytally.llm.row_numbers import numbered

#: Numbers in a block of the matrix (4 MB), and blocks that one task of a product adds up.
BLOCK_NUMBERS, BLOCKS_A_TASK = 1 << 19, 8
#: Entries as large as this can't be held exactly on the grid and count as not finite.
LARGEST = float(1 << 31)
#: Axes whose variance is this small against the largest hold rounding errors only.
NO_VARIANCE = 1e-12

RESULT = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def _usable(v: Column) -> Column:
    return v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. The rows are dealt to many tasks, whose sums are added at the end."""
    splits = max(1, rows.numRowBlocks // BLOCKS_A_TASK)
    turned = rows.transpose()._java_matrix_wrapper
    product = turned.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _spread(deviations: Column) -> Column:
    """Exact sum of squares of whole numbers."""
    squares = F.transform(deviations, lambda d: (d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    return F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, s: (total + s).cast("decimal(38,0)"))


def whiten(
    vectors: DataFrame, components: int = 32, steps: int = 64, offset: int = 1_000_000, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """One row per usable vector: ``vec_id`` and the columns of RESULT.

    Entries are put on a grid of ``steps`` to one, as whole numbers from ``offset``. ``deviation`` is the squared distance
    from the mean times ``n``, the number of usable vectors, squared. ``whitened`` holds the leading ``components``
    with unit variance, ``explained`` their shares of the whole variance; both are shorter if fewer axes have
    variance, and empty if all vectors are equal. ``identity_error`` is the largest difference between the
    covariance of the whitened rows and the identity.

    Null and empty vectors and those with null, non-finite or huge entries have no row. Nor have vectors of another length than
    most (of equally many, the longest). Repeated rows and rows without an id each count.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")).where(_usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], f"vec_id {vectors.schema[vec_id].dataType.simpleString()}, {RESULT}")
    size, n = sizes
    # Spark may work out the grid before it drops unusable rows, so no entry may overflow there.
    grid = F.transform("v", lambda c: F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * steps) + offset)
    whole = rows.where(F.size("v") == size).select("vec_id", grid.alias("x"))
    sums = [r.s for r in whole.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]

    deviations = F.transform(F.arrays_zip("x", F.lit(sums).alias("s")), lambda z: z["x"] * n - z["s"])
    deviated = whole.select("vec_id", deviations.alias("d"))
    placed = numbered(deviated, "index")
    centred = placed.select("index", array_to_vector(F.transform("d", lambda d: d / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(max(1, BLOCK_NUMBERS // size), size)
    variance, axes = np.linalg.eigh(_scatter(matrix) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    used = min(components, int((variance > NO_VARIANCE * max(variance[0], 1e-300)).sum()))
    if not used:
        return deviated.select("vec_id", F.lit(n).cast("long").alias("n"), _spread(F.col("d")).alias("deviation"), *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")), F.lit(0.0).alias("identity_error"))

    turn = axes[:, :used] / np.sqrt(variance[:used])
    block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, used, turn.ravel(order="F")))], 1)
    projected = matrix.multiply(BlockMatrix(block, size, used, size, used))
    error = float(np.abs(_scatter(projected) / n - np.eye(used)).max())
    result = projected.toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", result._java_matrix_wrapper._java_model)
    return placed.join(found.select("index", vector_to_array("vector").alias("whitened")), "index").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        _spread(F.col("d")).alias("deviation"),
        "whitened",
        F.lit((variance[:used] / variance.sum()).tolist()).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
