"""Whitening of embeddings, with covariances from exact integer products.

Components are rounded down to steps of 1/256.  For a block of vectors each
dimension is shifted to start at 0 and cut into its bits: the same bit of 64
vectors makes one word.  Two dimensions' products then add up to the set bits
that their words share, each pair of bits weighted by its place value.  Sums are
integers, so vectors far from the origin lose nothing, and any order of adding
gives the same matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, staged

_STEPS = 256
_LARGEST = float(1 << 32)
_BLOCK_ROWS = 8192
_NO_VARIANCE = 1e-12
_FIT = "dim int, n long, sums array<decimal(38,0)>, directions array<array<double>>, variances array<double>, total double"


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes[d, b]`` has bit ``b`` of column ``d`` of non-negative ``values``, 64 rows to a word."""
    bits = int(values.max(initial=0)).bit_length()
    rows = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    rows[:, :len(values)] = values.T
    planes = (rows[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns, as Python integers: shared bits are counted, not multiplied."""
    low = values.min(axis=0)
    planes = bit_planes(values - low)
    dims, bits, words = planes.shape
    flat, places = planes.reshape(dims * bits, words), np.array([1 << b for b in range(bits)], object)
    products = np.zeros((dims, dims), object)
    for i in range(dims if bits else 0):
        shared = np.stack([np.bitwise_count(flat[i * bits:] & plane).sum(axis=1, dtype=np.int64) for plane in planes[i]])
        products[i, i:] = products[i:, i] = places @ (shared.reshape(bits, dims - i, bits).astype(object) @ places)
    low, sums = low.astype(object), (values - low).astype(object).sum(axis=0)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(values) * np.outer(low, low)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with vectors ``x`` of one size, and these as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(at, _BLOCK_ROWS)
            sizes = block.column("dim").to_numpy()
            for dim in np.unique(sizes):
                own = block.filter(pa.array(sizes == dim))
                yield own, own.column("x").flatten().to_numpy().reshape(-1, dim)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's vectors; a last column of ones adds each dimension's sum and the count."""
    total: dict = {}
    for _, x in _blocks(batches):
        total[x.shape[1]] = total.get(x.shape[1], 0) + cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))
    for dim, products in total.items():
        i, j = np.triu_indices(dim + 1)
        yield pa.RecordBatch.from_pydict({"dim": pa.array(np.full(len(i), dim), pa.int32()), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                          "value": pa.array(map(Decimal, products[i, j]), pa.decimal128(38, 0))})


def principal_directions(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` directions of greatest variance (rows), their variances and the variance in all; centred as integers."""
    covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    return directions.T[::-1][:most], np.maximum(variances[::-1][:most], 0), float(np.trace(covariance))


class _Whitener:
    """What one vector size needs to whiten vectors; directions without variance give NaN."""

    def __init__(self, fit):
        self.n, self.sums, self.total = fit["n"], np.array([int(s) for s in fit["sums"]], object), fit["total"]
        variances = np.array(fit["variances"])
        self.scale = np.where(variances > _NO_VARIANCE * self.total, 1 / np.sqrt(np.maximum(variances, 1e-300)), np.nan)
        self.directions, self.explained = np.array(fit["directions"]), variances / (self.total or np.nan)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - S, exactly."""
        small = self.n * (int(np.abs(x).max(initial=0)) + 1) + max(map(abs, self.sums)) < 1 << 62
        return x * self.n - self.sums.astype(np.int64) if small else x.astype(object) * self.n - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions.T * self.scale


def _deviations(centred: np.ndarray) -> list[Decimal]:
    largest = int(np.abs(centred).max(initial=0))
    exact = centred if largest ** 2 * centred.shape[1] < 1 << 62 else centred.astype(object)
    return [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST)), F.lit(False))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) along the directions of greatest variance, each scaled to variance 1.

    Entries become x = floor(256 * entry).  Mean and covariance are those of the
    distinct x.  Returns, for each row and component: vec_id, component (from 1),
    n (distinct vectors), deviation (sum over dimensions of (n x - S)**2, exact),
    whitened, explained (the component's part of all variance) and identity_error
    (how far the covariance of the whitened distinct vectors is from the identity).

    Vectors that are null or hold null, NaN or entries of 2**32 or more take no
    part; each vector size is fitted by itself.  Repeated rows all stay.  A
    direction without variance has a null ``whitened``.  An empty table gives an
    empty result.
    """
    rows = (vectors.where(_usable(F.col("embedding")))
            .select("vec_id", F.size("embedding").alias("dim"), F.transform("embedding", lambda c: F.floor(c.cast("double") * _STEPS)).alias("x"))
            .where("dim > 0"))
    distinct = staged(rows.select("dim", "x").distinct(), "whitening")

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        dim = int(sums["dim"].iloc[0])
        products = np.zeros((dim + 1, dim + 1), object)
        products[sums["i"], sums["j"]] = products[sums["j"], sums["i"]] = [int(v) for v in sums["value"]]
        n, total = products[dim, dim], products[:dim, dim]
        directions, variances, trace = principal_directions(n, total, products[:dim, :dim], components)
        return pd.DataFrame({"dim": [dim], "n": [n], "sums": [[Decimal(s) for s in total]], "directions": [directions.tolist()],
                             "variances": [variances.tolist()], "total": [trace]})

    # One row for each vector size comes to the driver.
    products = distinct.mapInArrow(_scatter, "dim int, i int, j int, value decimal(38,0)").groupBy("dim", "i", "j").agg(F.sum("value").alias("value"))
    fits = {fit.dim: _Whitener(fit) for fit in products.groupBy("dim").applyInPandas(fit, _FIT).collect()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, x in _blocks(batches):
            w = fits[x.shape[1]].whitened(fits[x.shape[1]].centred(x))
            i, j = np.triu_indices(w.shape[1])
            yield pa.RecordBatch.from_pydict({"dim": pa.array(np.full(len(i), x.shape[1]), pa.int32()), "i": pa.array(i, pa.int32()),
                                              "j": pa.array(j, pa.int32()), "value": (w.T @ w)[i, j]})

    errors: dict = {}
    for cell in distinct.mapInArrow(spread, "dim int, i int, j int, value double").groupBy("dim", "i", "j").agg(F.sum("value").alias("value")).collect():
        error = abs(cell.value / fits[cell.dim].n - (cell.i == cell.j))
        errors[cell.dim] = max(errors.get(cell.dim, 0.0), 0.0 if np.isnan(error) else error)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, x in _blocks(batches):
            by = fits[x.shape[1]]
            centred = by.centred(x)
            values = by.whitened(centred)
            count = values.shape[1]
            row, component = np.divmod(np.arange(values.size), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": own.column("vec_id").take(pa.array(row)), "component": pa.array(component + 1, pa.int32()),
                "n": pa.array(np.full(len(row), by.n)), "deviation": pa.array(_deviations(centred), pa.decimal128(38, 0)).take(pa.array(row)),
                "whitened": pa.array(values.ravel(), from_pandas=True), "explained": pa.array(by.explained[component], from_pandas=True),
                "identity_error": pa.array(np.full(len(row), errors[x.shape[1]]))})

    return rows.mapInArrow(project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, "
                                    "deviation decimal(38,0), whitened double, explained double, identity_error double")


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four main directions; a deviation beyond 64 bits is null."""
    whitened = whiten(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
