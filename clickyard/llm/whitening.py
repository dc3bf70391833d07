"""Embeddings turned into uncorrelated components of equal variance.

The rows are centred and laid out as a distributed ``BlockMatrix``.  Its
transpose times itself is the scatter matrix, small enough for the driver to
take its eigenvectors; a last block multiplication projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyard.llm.text import settle

#: A block of rows holds about 8 MB.
BLOCK_NUMBERS = 1 << 20
#: Blocks that one task multiplies and adds up before sums are shuffled.
BLOCKS_A_TASK = 8
#: A component with less than this share of the variance is rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors teach: their number and sums, and a unit vector for each component."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviation(self, vector: Column) -> Column:
        """Squared distance from the mean, times the squared number of rows; null if no long can hold it."""
        apart = F.transform(vector, lambda x, i: F.try_subtract(F.try_multiply(x, F.lit(self.rows)), F.get(_array(self.sums), i)))
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``index``, from 0 without gaps.  ``rows`` must be settled, so that they always lie in the same partitions."""
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("_first"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    return (placed.join(F.broadcast(sizes.select("_part", "_first", before.alias("_before"))), "_part")
            .withColumn("index", F.col("_before") + F.col("_id") - F.col("_first")).drop("_part", "_id", "_first", "_before"))


def _matrix(numbered: DataFrame, vector: Column, rows: int, size: int) -> BlockMatrix:
    indexed = MLUtils.convertVectorColumnsFromML(numbered.select("index", array_to_vector(vector).alias("vector")))
    return IndexedRowMatrix(indexed, rows, size).toBlockMatrix(max(1, BLOCK_NUMBERS // size), size)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, without all its blocks meeting in one task."""
    turned = matrix.transpose()._java_matrix_wrapper
    blocks = -(-matrix.numRows() // matrix.rowsPerBlock)
    # Only the JVM's multiply can split the dimension that is summed over.
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, max(1, blocks // BLOCKS_A_TASK))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(spark: SparkSession, matrix: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    rows = spark.createDataFrame([(i, Vectors.dense(row)) for i, row in enumerate(directions)], ["index", "vector"])
    return matrix.multiply(IndexedRowMatrix(rows, *directions.shape).toBlockMatrix(*directions.shape))


def whiten(vectors: DataFrame, id_col: str, vector_col: str, most_components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """Project rows onto the ``most_components`` directions of greatest variance, each scaled to variance one.

    ``vector_col`` holds arrays of longs of one size, without nulls.  Mean and
    variance are those of the distinct vectors, so copies carry no extra weight.
    Returns (id, vector, whitened), where ``whitened`` has one number for each
    component, and what was learned.  Directions without variance are left out;
    if none has any, there is no row and nothing learned.  Repeated and null ids
    keep a row each.
    """
    rows = settle(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    distinct = settle(rows.select("vector").distinct())
    sums = [r.total for r in distinct.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
            .agg(F.sum("x").alias("total")).orderBy("place").collect()]
    nothing = rows.withColumn("whitened", F.array().cast("array<double>")).limit(0), None
    if not sums:
        return nothing
    spark, n, size = vectors.sparkSession, distinct.count(), len(sums)
    centred = F.transform("vector", lambda x, i: (x * F.lit(n) - F.get(_array(sums), i)) / F.lit(float(n)))
    fitted = _matrix(_numbered(distinct), centred, n, size)
    covariance = _scatter(fitted) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    largest = np.argsort(-variances, kind="stable")[:most_components]
    largest = largest[variances[largest] > LEAST_SHARE * np.trace(covariance)]
    if not len(largest):
        return nothing
    variances, directions = variances[largest], directions[:, largest]
    scaled = directions / np.sqrt(variances)
    error = np.abs(_scatter(_projected(spark, fitted, scaled)) / n - np.eye(len(largest))).max()
    learned = Whitening(n, sums, directions, variances, variances / np.trace(covariance), float(error))
    numbered = _numbered(rows)
    projected = _projected(spark, _matrix(numbered, centred, rows.count(), size), scaled).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    return (numbered.join(whitened.select("index", vector_to_array("vector").alias("whitened")), "index").drop("index"), learned)
