"""Whitening embeddings from exact covariances.

Vectors become whole numbers, ``floor(scale * entry) + offset``.  Sums of products
of such numbers are taken exactly from bits: for a block of rows, each dimension's
numbers without the offset are written in two's complement, and every bit plane is
packed across the rows into words.  The AND of two planes has as many ones as rows
that have both bits, so weighted counts of ones add up to the sum of products of two
dimensions.  A further dimension that is always 1 gives sums and the row count.

The tasks' sums are added by Spark as decimals.  Only as many as dimensions squared
reach the driver, which centres them as whole numbers, divides, and decomposes the
covariance.  Each vector is then projected on the components and scaled to variance 1.

Defined cases: vectors that are null, or hold null, NaN or infinite entries, are left
out, as are those that don't have the table's most frequent length (the greatest of
equally frequent ones).  Numbers beyond ``±2^40`` around the offset count as that
bound.  Components without variance can't be scaled and are left out, so equal or
single vectors have none and give no rows.  Repeated rows and null ids each count.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.session import new_run_dir

#: Greatest distance of a whole number from the offset.
BOUND = 1 << 40

#: Rows whose bit planes are compared at once.
_ROWS = 1024


def _usable(vector: str) -> Column:
    """Vectors with finite entries only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _numbers(column: pa.Array, scale: float) -> np.ndarray:
    """Whole numbers without their offset, one row per vector."""
    flat = column.flatten().cast(pa.float64()).to_numpy()
    with np.errstate(over="ignore"):
        return np.clip(np.floor(flat * scale), -BOUND, BOUND).astype(np.int64).reshape(len(column), -1)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Two's complement bits of some rows of numbers, packed across the rows into
    words: plane, dimension, word.  The last plane holds the signs."""
    bits = int(max(numbers.max(initial=0), -1 - numbers.min(initial=0))).bit_length()
    planes = np.zeros((bits + 1, numbers.shape[1], -(-len(numbers) // 64) * 8), np.uint8)
    for p in range(bits + 1):
        own = np.packbits((numbers >> p & 1).astype(bool).T, axis=1)
        planes[p, :, : own.shape[1]] = own
    return planes.view(np.uint64)


class Scatter:
    """Sums of products of all pairs of dimensions, by the weight of their bits."""

    def __init__(self, dimensions: int):
        self.by_weight = np.zeros((2 * BOUND.bit_length() + 1, dimensions, dimensions), np.int64)

    def add(self, numbers: np.ndarray) -> None:
        planes = bit_planes(numbers)
        sign = len(planes) - 1
        for p, left in enumerate(planes):
            for q, right in enumerate(planes):
                both = np.bitwise_count(left[:, None, :] & right[None, :, :]).sum(axis=2, dtype=np.int64)
                self.by_weight[p + q] += -both if (p == sign) != (q == sign) else both

    def total(self) -> list[list[int]]:
        weights = np.array([1 << w for w in range(len(self.by_weight))], object)
        used = self.by_weight.any(axis=(1, 2))
        return np.tensordot(weights[used], self.by_weight[used].astype(object), 1).tolist() if used.any() else self.by_weight[0].tolist()


def _scatter(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Scatter] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                numbers = _numbers(batch.column("vector").filter(pc.equal(sizes, size)), scale)
                numbers = np.column_stack([np.ones(len(numbers), np.int64), numbers])
                own = found.setdefault(size, Scatter(size + 1))
                for at in range(0, len(numbers), _ROWS):
                    own.add(numbers[at : at + _ROWS])
        for size, own in found.items():
            cells = [(i, j, decimal.Decimal(v)) for i, row in enumerate(own.total()) for j, v in enumerate(row) if i <= j]
            i, j, v = zip(*cells, strict=True)
            yield pa.record_batch(
                [pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(v, pa.decimal128(38, 0))], ["size", "i", "j", "total"]
            )

    return run


@dataclass
class Whitening:
    """A fitted transformation.  ``sums`` are of the numbers without their offset;
    ``axes`` has one scaled component per row."""

    size: int
    scale: float
    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, numbers: np.ndarray) -> list[decimal.Decimal | None]:
        """Per row the squared distance of ``n`` times the numbers from the sums;
        null from 10^38 on, which a decimal can't hold."""
        largest = int(np.abs(numbers).max(initial=0))
        small = max(largest, max(map(abs, self.sums), default=0)) * largest * self.size < 1 << 62
        x = numbers if small else numbers.astype(object)
        squares = (x * x).sum(axis=1).tolist()
        products = (x @ np.array(self.sums, np.int64 if small else object)).tolist()
        whole = sum(s * s for s in self.sums)
        exact = [self.n * self.n * s - 2 * self.n * p + whole for s, p in zip(squares, products, strict=True)]
        return [decimal.Decimal(e) if e < 10**38 else None for e in exact]


def fit(vectors: DataFrame, scale: float = 64.0, components: int = 32) -> Whitening | None:
    """``vectors`` has a column ``vector`` of usable vectors; None if there are none."""
    path = f"{new_run_dir(vectors.sparkSession, 'whitening')}/sums"
    sums = vectors.select("vector").mapInArrow(_scatter(scale), "size int, i int, j int, total decimal(38,0)")
    sums.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).write.parquet(path)
    sums = vectors.sparkSession.read.parquet(path)
    most = sums.filter("i = 0 and j = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], int(most["total"])
    total = np.zeros((size + 1, size + 1), object)
    for r in sums.filter(F.col("size") == size).collect():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["total"])
    own = total[0, 1:]
    centred = n * total[1:, 1:] - own[:, None] * own[None, :]
    covariance = (centred / (n * n)).astype(float)
    values, vectors_ = np.linalg.eigh(covariance)
    values, found = values[::-1], vectors_[:, ::-1].T
    varying = values > values.max(initial=0) * size * np.finfo(float).eps
    values, found = values[varying][:components], found[varying][:components]
    # Either direction is right; the largest entry is made positive.
    found = found * np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    axes = found / np.sqrt(values)[:, None]
    error = float(np.abs(axes @ covariance @ axes.T - np.eye(len(axes))).max(initial=0))
    return Whitening(size, scale, n, own.tolist(), axes, values / (np.trace(covariance) or 1), error)


def _apply(model: Whitening):
    mean = np.array([s / model.n for s in model.sums])
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.axes)
        for batch in batches:
            numbers = _numbers(batch.column("vector"), model.scale)
            rows = pa.array(np.repeat(np.arange(len(batch)), k))
            deviation = pa.array(model.deviations(numbers), pa.decimal128(38, 0))
            each = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)), ((numbers - mean) @ model.axes.T).ravel(), np.tile(model.explained, len(batch))]
            component, whitened, explained = map(pa.array, each)
            constant = [pa.array(np.full(len(rows), v)) for v in (model.n, model.identity_error)]
            yield pa.record_batch([batch.column("id").take(rows), component, constant[0], deviation.take(rows), whitened, explained, constant[1]], names)

    return run


def whiten(embeddings: DataFrame, vector: str = "embedding", id_column: str = "vec_id", scale: float = 64.0, components: int = 32) -> DataFrame:
    """One row per usable vector and component: id, component (from 1, by falling
    variance), n (vectors), deviation (see :meth:`Whitening.deviations`), whitened,
    explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity)."""
    used = embeddings.filter(_usable(vector)).select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    model = fit(used, scale, components)
    schema = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    return used.filter(F.size("vector") == model.size).mapInArrow(_apply(model), schema)
