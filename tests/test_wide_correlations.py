"""Correlations of a thousand columns, added up in blocks, equal NumPy's."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stratiform.operators.correlation import moments


def table(spark, values):
    rows = spark.createDataFrame([(x.tolist(),) for x in values], "x array<double>").repartition(5)
    names = [f"c{i}" for i in range(values.shape[1])]
    return rows.select(*[F.col("x")[i].alias(c) for i, c in enumerate(names)]), names


def test_thousand_columns(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 1000)) + 1e4
    values[:, 1:] += 0.7 * values[:, :-1]
    values[:, 500] = 3.0
    df, names = table(spark, values)
    got = moments(df, names)
    assert got.n == 400
    np.testing.assert_allclose(got.mean, values.mean(axis=0))
    np.testing.assert_allclose(got.cov, np.cov(values, rowvar=False), atol=1e-8)
    r = got.corr()
    assert np.isnan(r[500]).all() and np.nanmax(np.abs(r)) <= 1 + 1e-9


def test_wide_tables_of_few_rows(spark):
    df, names = table(spark, np.arange(200.0).reshape(2, 100))
    assert moments(df.where("c0 < 0"), names).n == 0
    one = moments(df.where("c0 = 0"), names)
    assert one.n == 1 and np.isnan(one.cov).all() and one.mean[3] == 3
    np.testing.assert_allclose(moments(df, names).cov, np.full((100, 100), 5000.0))
