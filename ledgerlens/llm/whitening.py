"""Whitening of vectors with an exact covariance, counted on bit planes.

Every component c becomes the integer floor(64 * c) + 1,000,000.  The
covariance is taken over each distinct integer vector once.  Its cross-products
are sums of integers, and they are counted instead of multiplied: a block's
values, less the smallest of their dimension, are cut into bit planes, each
plane's bits are packed across rows into 64-bit words, and the bits that two
planes have in common count with the planes' weights.

Blocks add up to exact sums of products, whatever the order or number of
tasks.  They are centred as integers, so that no digits cancel, and only then
divided.  The driver receives one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read

STEPS = 64              # integer steps in a component of 1
OFFSET = 1_000_000
LIMIT = float(1 << 50)  # larger components count as this one
BLOCK_ROWS = 8192
LEAST_VARIANCE = 1e-11  # of the largest component's; below, rounding outweighs the variance
COMPONENTS = 16
SUMS = -1               # stands for the second dimension in a row that holds a plain sum


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of integers as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(planes, dimensions, words): bits of non-negative ``values``, packed across rows into 64-bit words."""
    rows, dimensions = values.shape
    planes = np.arange(max(1, int(values.max()).bit_length()), dtype=np.int64)
    bits = np.zeros((len(planes), dimensions, -(-rows // 64) * 64), np.uint8)
    bits[:, :, :rows] = values.T >> planes[:, None, None] & 1
    return np.packbits(bits, axis=2).view(np.uint64)


def products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of column products of an integer matrix, as Python integers."""
    least = values.min(0)
    planes = bit_planes(values - least)
    n, dimensions = planes.shape[:2]
    flat = planes.reshape(n * dimensions, -1)
    weights = np.array([1 << k for k in range(n)], object)
    shifted = (np.bitwise_count(planes).sum(2, dtype=np.int64).astype(object) * weights[:, None]).sum(0)
    cross = np.zeros((dimensions, dimensions), object)
    for k, bits in enumerate(flat):
        common = np.bitwise_count(flat & bits).sum(1, dtype=np.int64).reshape(n, dimensions)
        cross[k % dimensions] += (common.astype(object) * weights[:, None]).sum(0) * weights[k // dimensions]
    least = least.astype(object)
    cross += np.outer(least, shifted) + np.outer(shifted, least) + np.outer(least, least) * len(values)
    return shifted + least * len(values), cross


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, sums, cross = 0, 0, 0
    for batch in batches:
        values = matrix(batch.column("x"))
        for at in range(0, len(values), BLOCK_ROWS):
            own = products(values[at: at + BLOCK_ROWS])
            sums, cross = sums + own[0], cross + own[1]
        rows += len(values)
    if rows:
        i, j = np.triu_indices(len(sums))
        every = np.arange(len(sums))
        total = [Decimal(int(v)) for v in (*cross[i, j], *sums, rows)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([i, every, [SUMS]]).astype(np.int32)),
             pa.array(np.concatenate([j, np.full(len(sums) + 1, SUMS)]).astype(np.int32)),
             pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])


class Whitening:
    """Mean and leading components of a set of integer vectors, from their exact sums."""

    def __init__(self, n: int, sums: np.ndarray, cross: np.ndarray, components: int) -> None:
        self.n, self.sums = n, sums
        covariance = ((cross * n - np.outer(sums, sums)) / (n * n)).astype(np.float64)
        variances, axes = np.linalg.eigh(covariance)
        variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
        kept = variances > max(LEAST_VARIANCE * variances[0], 0)
        self.axes = axes[:, kept] / np.sqrt(variances[kept])
        self.explained = variances[kept] / max(np.trace(covariance), np.finfo(float).tiny)
        error = self.axes.T @ covariance @ self.axes - np.eye(kept.sum())
        self.identity_error = float(np.abs(error).max(initial=0.0))

    def centred(self, values: np.ndarray) -> np.ndarray:
        """n * x - sum, exactly; as Python integers where 64 bits might not hold the sum of squares."""
        middle = self.sums // self.n
        far = values - middle.astype(np.int64)
        if (self.n * (int(np.abs(far).max(initial=0)) + 1)) ** 2 * far.shape[1] >= 1 << 63:
            far = far.astype(object)
        return far * self.n - (self.sums - middle * self.n).astype(np.int64)


def _project(whitening: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = whitening.axes.shape[1]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                centred = whitening.centred(matrix(part.column("x")))
                deviation = [Decimal(int(v)) if v < 10**38 else None for v in (centred * centred).sum(1)]
                whitened = (centred / whitening.n).astype(np.float64) @ whitening.axes
                row = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(row), whitening.n)), pa.array(deviation, pa.decimal128(38, 0)).take(row),
                     pa.array(whitened.ravel()), pa.array(np.tile(whitening.explained, len(part))),
                     pa.array(np.full(len(row), whitening.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def fit_whitening(integers: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors in column ``x``; None if there are none."""
    # A vector on very many rows shrinks to one in every task before the shuffle.
    found = integers.select("x").distinct().mapInArrow(_scatter, "i int, j int, total decimal(38,0)")
    total = found.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    if not len(total):
        return None
    i, j, value = total.i.to_numpy(), total.j.to_numpy(), np.array([int(t) for t in total.total], object)
    dimensions = i.max() + 1
    sums, cross = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
    pair, single = j != SUMS, (j == SUMS) & (i != SUMS)
    cross[i[pair], j[pair]] = cross[j[pair], i[pair]] = value[pair]
    sums[i[single]] = value[single]
    return Whitening(int(value[i == SUMS][0]), sums, cross, components)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Leading whitened components of every row of ``vectors`` (vec_id, vector), a row for each component.

    vec_id; component (from 1, by falling variance); n (distinct vectors
    fitted); deviation (squared distance from the mean times n squared, exact,
    null from 10^38 on); whitened; explained (the component's share of the
    variance); identity_error (how far the whitened vectors' covariance is
    from the identity).

    Null and empty vectors, those with null or non-finite components, and
    those whose length is not the most frequent one take no part.  Repeated
    rows each get their result and count once in the fit.  Components without
    variance are left out, so equal vectors alone give no rows.  Other columns
    are ignored.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LIMIT)), F.lit(-LIMIT)) * STEPS) + OFFSET
    rows = vectors.filter(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("vector", step).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("x") == (lengths["length"] if lengths else 0))
    whitening = fit_whitening(rows, components)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if whitening is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(_project(whitening), schema)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """Up to 16 whitened components of all ``embeddings``; deviations that exceed 64 bits are null."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
