"""Whitened vectors against NumPy's own covariance."""

from decimal import Decimal

import numpy as np
import pytest

from tallyspark.llm.whitening import cross_products, run_whitened_embeddings, whiten


@pytest.mark.parametrize("rows,dims,low,high", [(1, 1, 5, 6), (5, 3, -4, 4), (64, 2, 0, 2), (1000, 7, -300, 999), (65, 4, 1 << 30, (1 << 30) + 9)])
def test_cross_products_are_exact(rows, dims, low, high):
    x = np.random.default_rng(rows).integers(low, high, (rows, dims)).astype(object)
    assert (cross_products(x.astype(np.int64)) == x.T @ x).all()


def test_all_embeddings(spark, odd_dir):
    rows = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect() if r.embedding]
    x = np.floor(np.array([r.embedding for r in rows]) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    found = run_whitened_embeddings(spark, odd_dir).toPandas()
    by_row = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    assert np.abs(by_row) == pytest.approx(np.abs(expected), abs=1e-9) and found["identity_error"].max() < 1e-9
    first = found[found["component"] == 1].set_index("vec_id").loc[[r.vec_id for r in rows]]
    assert first["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist() and set(first["n"]) == {n}
    assert first["explained"].iloc[0] == pytest.approx(variances[-1] / variances.sum())


def test_odd_vectors(spark):
    """Null, empty, NaN, infinite and huge vectors go; repeated ones stay; sizes have fits of their own."""
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, -0.0]), (None, [0.001, -5.0]), (3, [float("nan"), 1.0]), (4, None), (5, []),
            (6, [1.5]), (7, [1e30, 1.0]), (8, [None, 1.0]), (9, [float("inf"), 0.0])]
    vectors = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<double>, n int, x int")
    found = whiten(vectors).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (2, 1, 3), (2, 2, 3), (6, 1, 1)]
    single = next(r for r in found if r.vec_id == 6)
    assert (single.whitened, single.deviation, single.identity_error) == (None, Decimal(0), 0.0)
    assert whiten(vectors.limit(0)).count() == 0
