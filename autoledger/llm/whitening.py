"""Whiten embeddings: project them on their main directions so that each has variance 1.

Rows are numbered, centred and cut into the distributed blocks of a Spark MLlib ``BlockMatrix``.
The transposed matrix times itself gives the scatter of all directions, whose eigenvectors are
found on the driver: a square of the vectors' length, whatever their number.  A second
multiplication, by the whitening matrix, projects the rows.

The fit counts each distinct vector once, so that vectors with very many copies don't turn the
directions towards them.  Entries are taken in whole ``1 / steps``, rounded down, which makes
sums, means and distances from the mean exact at any number of rows.

Left out are vectors that are null, empty, hold null or non-finite entries, or have another length
than most (of equally frequent lengths the larger one stays).  Repeated rows stay, each with its
own result.  Directions along which the vectors don't vary can't be whitened and are left out, so
one distinct vector alone has no result.  Only ``vec_id`` and the vector are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.operators.keys import assign_sequential_ids

BLOCK = 1024  # rows and columns of a block
BLOCKS_MET = 16  # blocks that one task multiplies for the scatter
_FLAT = 1e-11  # share of the largest variance below which rounding decides
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whole_steps(vector: Column, steps: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _usable(vector: Column) -> Column:
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fits), F.lit(False))


def _blocks(rows: DataFrame, centred: Column, n_rows: int, width: int) -> BlockMatrix:
    """The centred vectors, each at its ``row``; rows that are missing count as zero."""
    indexed = rows.select("row", array_to_vector(centred).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n_rows, width).toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix, summed up from parts of the rows.

    ``BlockMatrix.multiply`` alone would bring all blocks into the one task that makes the result.
    """
    parts = -(-matrix.numRowBlocks // BLOCKS_MET)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16, steps: int = 64) -> DataFrame:
    """One row for each vector and component: its place on the whitened component.

    Components are numbered from 1 by falling variance; ``explained`` is a component's share of all
    variance.  ``n`` counts the distinct vectors of the fit, and ``deviation`` is the squared distance
    of the vector from their mean, times n squared, in steps; it is null beyond the range of a long.
    ``identity_error`` says how far the covariance of the result is from the identity at most.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("v")).where(_usable(F.col("v")))
    lengths = own.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    width, n_rows = lengths["width"], lengths["count"]
    whole = own.where(F.size("v") == width).select("vec_id", _whole_steps(F.col("v"), steps).alias("x"))
    indexed = assign_sequential_ids(whole, ["vec_id", "x"], "row", start=-1)

    fit = indexed.groupBy("x").agg(F.min("row").alias("row")).checkpoint()
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n = sums[0]["n"]
    from_mean = F.zip_with("x", F.lit([r["sum"] for r in sums]), lambda x, s: F.lit(n).cast("long") * x - s)  # n times as large
    centred = F.transform(from_mean, lambda d: d.cast("double") / n)

    fit_blocks = _blocks(fit, centred, n_rows, width)
    variances, directions = np.linalg.eigh(_scatter(fit_blocks) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = int(min(components, (variances > max(variances[0], 0) * _FLAT).sum()))
    if not kept:
        return spark.createDataFrame([], RESULT)
    scale = directions[:, :kept] / np.sqrt(variances[:kept])
    parts = [((i, 0), Matrices.dense(len(part), kept, part.ravel(order="F"))) for i, part in enumerate(np.split(scale, range(BLOCK, width, BLOCK)))]
    whitening = BlockMatrix(spark.sparkContext.parallelize(parts), BLOCK, BLOCK, width, kept)
    covariance = fit_blocks.multiply(whitening).toIndexedRowMatrix().computeGramianMatrix().toArray() / n
    identity_error = float(np.abs(covariance - np.eye(kept)).max())

    projected = _blocks(indexed, centred, n_rows, width).multiply(whitening).toIndexedRowMatrix()
    places = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("row", "place")
    squares = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(x) for x in variances[:kept] / variances.sum()])
    return (
        indexed.select("row", "vec_id", squares.alias("deviation"))
        .join(places.select("row", vector_to_array("place").alias("place")), "row")
        .select("vec_id", "deviation", F.posexplode("place").alias("k", "whitened"))
        .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("k")).alias("explained"), F.lit(identity_error).alias("identity_error"))
    )
