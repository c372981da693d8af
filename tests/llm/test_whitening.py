"""Whitened vectors against numpy with Python integers."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, vector array<float>, n long, component string"


def test_products_of_columns_are_exact():
    values = np.random.default_rng(1).integers(-2**40, 2**45, (131, 5))
    sums, cross = whitening.products(values)
    whole = values.astype(object)
    assert (sums == whole.sum(0)).all() and (cross == whole.T @ whole).all()


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_components_are_whitened_over_distinct_vectors(spark, scale):
    points = (np.random.default_rng(3).normal(size=(300, 20)) * np.linspace(1, 3, 20) * scale).astype(np.float32)
    points[10:60] = points[0]
    rows = [(k, p.tolist(), 1, "x") for k, p in enumerate(points)] + [(5, points[5].tolist(), 1, "x")]
    odd = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [float("nan")] * 20, 1, "x"), (903, [1.0], 1, "x"),
           (904, [None] * 20, 1, "x"), (905, [float("inf")] * 20, 1, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), components=16).toPandas()
    x = np.floor(64 * points.astype(float)).astype(np.int64).astype(object) + 10**6
    fit = np.array(sorted(set(map(tuple, x.tolist()))), object)
    n, sums = len(fit), fit.sum(0)
    assert len(got) == 301 * 16 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    first = got[got.component == 1].drop_duplicates("vec_id").set_index("vec_id").deviation
    assert [int(first[k]) for k in range(300)] == ((n * x - sums) ** 2).sum(1).tolist()
    table = got[~got.vec_id.isin([5])].pivot(index="vec_id", columns="component", values="whitened")
    ids = [k for k in [0, *range(1, 10), *range(60, 300)] if k != 5]
    own = np.vstack([table.loc[ids].to_numpy(), got[got.vec_id == 5].whitened.to_numpy()[:16]])
    assert np.abs(own.T @ own / n - np.eye(16)).max() < 1e-9


def test_vectors_without_variance_and_empty_tables_give_no_rows(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, "x") for k in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
