"""Whitening of embeddings that holds each distinct vector once.

Equal vectors are grouped first. Their multiplicities weigh the means and the
covariance, whose principal components are found from one small matrix; every
distinct vector is then projected once and joined back to its rows.

Vectors are arrays of whole numbers. Defined results: null vectors, vectors
with a null entry, and vectors of another length than most (ties: the longer)
are left out; directions in which the vectors do not vary have no component;
an empty table gives no rows. A deviation over 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from povista.llm.tables import written

#: A vector that makes up this share of the rows is joined by broadcast; there are at most as many.
HOT_SHARE = 1000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Weighted sum of the outer products of the centred vectors of ``rows`` (weight, vector)."""
    width = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b.column(1)) - centre
            total += (x * b.column(0).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["cells"])

    cells = rows.mapInArrow(multiply, "cells array<double>").select(F.posexplode("cells")).groupBy("pos").agg(F.sum("col").alias("sum"))
    out = np.zeros(width * width)
    for r in cells.collect():
        out[r.pos] = r["sum"]
    return out.reshape(width, width)


def _sums(rows: DataFrame) -> list:
    """Weighted sum of each entry of the vectors of ``rows`` (weight, vector)."""
    entries = rows.select("weight", F.posexplode("vector"))
    sums = entries.groupBy("pos").agg(F.sum(F.col("weight") * F.col("col")).alias("sum")).collect()
    return [r["sum"] for r in sorted(sums, key=lambda r: r.pos)]


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 32, count_copies: bool = True) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) per usable row.

    ``whitened`` are the standardised projections on the components in order
    of falling variance, ``explained`` their shares of all variance, and
    ``deviation`` is the sum of (n * x - S) squared over the entries x of a
    vector, where S are the sums over the ``n`` vectors fitted. Each distinct
    vector counts as often as it occurs or, without ``count_copies``, once.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    schema = "key " + vectors.select(key).schema[0].dataType.simpleString() + ", n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    widths = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    rows = rows.where(F.size("vector") == widths.width)
    distinct = written(rows.groupBy("vector").agg(F.count("*").alias("copies")), "distinct-vectors")
    fit = distinct.select((F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight"), "vector")
    n, total = fit.agg(F.sum("weight")).first()[0], distinct.agg(F.sum("copies")).first()[0]
    sums = _sums(fit.withColumn("vector", F.col("vector").cast("array<decimal(20,0)>")))
    # Centred on a whole number near the mean, so that products stay small and exact.
    near = np.array([int(s) // n for s in sums])
    left = np.array([int(s) % n for s in sums])
    mean = left / n

    values, directions = np.linalg.eigh(_products(fit, near + mean) / n)
    trace = values.sum()
    order = [k for k in np.argsort(-values) if values[k] > 1e-12 * trace][:components]
    shares, scale = (values[order] / trace).tolist(), directions[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1)) - near
            exact = np.abs(x).max(initial=0) < (1 << 62) // n
            off = x * n - left if exact else x.astype(object) * n - left
            # Squares that may pass 64 bits are added as Python integers.
            small = exact and (off.astype(float) ** 2).sum(1).max(initial=0) < 2 ** 62
            square = (off ** 2).sum(1) if small else [v if v < 2 ** 63 else None for v in (off.astype(object) ** 2).sum(1)]
            white = (x - mean) @ scale
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(square, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                                             ["copies", "vector", "deviation", "whitened"])

    white = written(distinct.select("copies", "vector").mapInArrow(project, "copies long, vector array<long>, deviation long, whitened array<double>"), "whitened-vectors")
    weighed = white.select((F.col("copies").cast("double") if count_copies else F.lit(1.0)).alias("weight"), F.col("whitened").alias("vector"))
    error = 0.0
    if order:
        spread = _products(weighed, np.array(_sums(weighed)) / n) / n
        error = float(np.abs(spread - np.eye(len(order))).max())
    hot = F.col("copies") * HOT_SHARE >= total
    common = F.broadcast(white.where(hot).drop("copies"))
    joined = rows.join(common, "vector").union(
        rows.join(common.select("vector"), "vector", "left_anti").join(white.where(~hot).drop("copies"), "vector"))
    return joined.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
