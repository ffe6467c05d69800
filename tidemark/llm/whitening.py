"""Whiten embeddings: project them on their main directions, all scaled to unit variance.

Vectors hold whole numbers (see :func:`quantised`), so sums over all rows are exact and do not depend on how rows
are spread. Every distinct vector counts once in the fit, however many rows repeat it.

The centred vectors form distributed blocks of rows. A product of their transpose with themselves gives the scatter
matrix, which is as small as the vectors are long; its eigenvectors are found on the driver. A second product of
blocks projects the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.numbering import number_rows
from tidemark.llm.scratch import Scratch
from tidemark.sources.tables import read_table

BLOCK_ENTRIES = 1 << 17
BLOCKS_PER_TASK = 16
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
# Directions with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12


def quantised(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers of ``steps`` to the unit, moved up by ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + shift)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""

    def broken(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    return F.coalesce(~F.exists(vector, broken), F.lit(False))


def _blocks(rows: DataFrame, size: int) -> BlockMatrix:
    """The ``centred`` vectors as blocks of rows, placed by ``place``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("place", array_to_vector("centred").alias("row")), "row")
    return IndexedRowMatrix(vectors, numCols=size).toBlockMatrix(max(1, BLOCK_ENTRIES // size), size)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The product of the transpose with the matrix itself.

    All blocks add to the same small result, so they are multiplied in many tasks and
    then added up. Only the JVM method takes that number of tasks.
    """
    tasks = max(1, -(-blocks.numRows() // (blocks.rowsPerBlock * BLOCKS_PER_TASK)))
    left, right = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper
    product = BlockMatrix(left.call("multiply", right._java_model, tasks), blocks.colsPerBlock, blocks.colsPerBlock)
    return product.toLocalMatrix().toArray()


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Whiten ``rows`` (id, x), where ``x`` is an array of whole numbers.

    Returns for each row and component, numbered from 1 by falling variance: id, component, n (distinct vectors),
    deviation (squared distance from the mean times n squared), whitened, explained (the component's share of all
    variance) and identity_error (the largest entry by which the covariance of the whitened vectors differs from
    the identity).

    Rows may repeat ids or vectors. Vectors of another length than most rows have (of equally common lengths, the
    longest counts) are left out, as are rows without a vector. Directions without variance are no components, so
    equal vectors, or an empty table, give no rows. Other columns are left out.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "whitening")
    rows = scratch.save(rows.select("id", "x").where("x IS NOT NULL"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = spark.createDataFrame([], f"id {rows.schema['id'].dataType.simpleString()}, {RESULT}")
    if common is None or common["size"] == 0:
        return nothing
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    fit = number_rows(scratch.save(rows.select("x").distinct()), [F.asc("x")], scratch)
    entries = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n"))
    sums = sorted(entries.collect())
    n = sums[0]["n"]
    totals = F.array(*[F.lit(s["total"]).cast("long") for s in sums])

    def centre(table: DataFrame) -> DataFrame:
        apart = table.withColumn("apart", F.zip_with("x", totals, lambda x, total: x * n - total))
        return apart.withColumn("centred", F.transform("apart", lambda a: a / F.lit(float(n))))

    fitted = _blocks(centre(fit), size)
    covariance = _scatter(fitted) / n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    if not len(order) or variances.max() <= 0:
        return nothing
    kept, found = variances[order], len(order)
    scaled = directions[:, order] / np.sqrt(kept)
    block = Matrices.dense(size, found, scaled.flatten("F").tolist())
    weights = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, found)
    error = float(np.abs(_scatter(fitted.multiply(weights)) / n - np.eye(found)).max())

    numbered = scratch.save(centre(number_rows(rows, [F.asc("id")], scratch)))
    projected = _blocks(numbered, size).multiply(weights).toIndexedRowMatrix().rows
    projected = projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("place long, values array<double>")
    exact = F.aggregate(
        "apart", F.lit(0).cast("decimal(38,0)"),
        lambda total, a: (total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)"),
    )
    shares = F.array(*[F.lit(float(v)) for v in kept / np.trace(covariance)])
    return numbered.select("id", "place", exact.alias("deviation")).join(projected, "place").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", F.posexplode("values").alias("at", "whitened")
    ).select(
        "id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 16 whitened components of every embedding with a complete vector.

    A squared distance that a long cannot hold is null.
    """
    table = read_table(spark, base, "embeddings").where(usable(F.col("embedding")))
    white = whiten(table.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("x")))
    return white.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")
