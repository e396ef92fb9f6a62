"""Density, smooth curve and normal quantiles against brute-force NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data
from scoreloom.functions.distributions import (chi2_upper, f_upper, normal_quantile, normal_quantile_column,
                                               t_two_sided)
from scoreloom.operators.describe import density_curve
from scoreloom.operators.smooth import smooth_curve
from scoreloom.plans import cohort, reactor


def test_density_matches_brute_force(spark):
    readings = reactor.load_readings(spark, data("sf0.001"))
    got = density_curve(readings, ["time"], "biomass", points=512).where("time = 7").toPandas().sort_values("point")
    v = readings.where("time = 7 AND biomass IS NOT NULL").toPandas().biomass.to_numpy()
    n = len(v)
    lo = min(v.std(ddof=1), (np.quantile(v, 0.75) - np.quantile(v, 0.25)) / 1.34)
    h = 0.9 * lo * n ** -0.2
    x = v.min() + np.arange(512) * (v.max() - v.min()) / 511
    dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(got.x.to_numpy(), x, rtol=1e-12)
    np.testing.assert_allclose(got.density.to_numpy(), dens, rtol=1e-9)


def _loess_brute(x, y, at, span=0.75):
    n = len(x)
    q = int(math.floor(span * n))
    d = np.abs(x - at)
    D = np.sort(d)[q - 1]
    w = np.where(d < D, (1 - (d / D) ** 3) ** 3, 0.0)
    if D <= 0 or len(np.unique(x[w > 0])) < 3:
        return None
    A = np.column_stack([np.ones(n), x - at, (x - at) ** 2])
    coef = np.linalg.solve(A.T @ (w[:, None] * A), A.T @ (w * y))
    return coef[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("direct_x", [200_000, 150])
def test_smooth_matches_brute_force(spark, folder, direct_x):
    table = cohort.visit_table(cohort.load_cohort(spark, data(folder)), "fa_fx")
    got = smooth_curve(table, ["time"], "age", "fa_fx", direct_x=direct_x).toPandas()
    pdf = table.toPandas()
    assert len(got) == 80 * pdf.time.nunique()
    for (time, _), row in got.set_index(["time", "point"]).iterrows():
        part = pdf[pdf.time == time]
        exp = _loess_brute(part.age.to_numpy(), part.fa_fx.to_numpy(), row["age"])
        if exp is None:
            assert row["fitted"] is None or np.isnan(row["fitted"])
        else:
            assert row["fitted"] == pytest.approx(exp, rel=1e-8, abs=1e-10)


def test_normal_quantile_column(spark):
    ps = [1e-12, 1e-5, 0.01, 0.2, 0.5, 0.77, 0.999, 1 - 1e-9]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in ps], "p double").select(normal_quantile_column(F.col("p"))).collect()]
    np.testing.assert_allclose(got, [normal_quantile(p) for p in ps], rtol=1e-12)
    assert normal_quantile(0.975) == pytest.approx(1.959963984540054, rel=1e-12)
    assert normal_quantile(0.5) == 0.0


def test_tail_probabilities():
    assert t_two_sided(2.0, 10) == pytest.approx(0.07338803477074, rel=1e-9)
    assert chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert f_upper(1.0, 5, 5) == pytest.approx(0.5, rel=1e-9)
    assert chi2_upper(10.0, 4) == pytest.approx(math.exp(-5) * (1 + 5), rel=1e-9)


def test_quantile_positions(spark):
    q = cohort.residual_quantiles_job(spark, data("sf0.001")).toPandas().sort_values("rank")
    n = len(q)
    assert list(q["rank"]) == list(range(1, n + 1))
    assert np.all(np.diff(q.residual.to_numpy()) >= 0)
    a = 0.375 if n <= 10 else 0.5
    np.testing.assert_allclose(q.theoretical.to_numpy(), [normal_quantile((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)], rtol=1e-10)


def test_smooth_runs_many_groups_without_state_on_the_driver(spark):
    rows = spark.range(60_000).select((F.col("id") % 3000).alias("g"), (F.col("id") / 3000).cast("int").cast("double").alias("x"))
    got = smooth_curve(rows.withColumn("y", F.col("x") * F.col("x") + F.col("g")), ["g"], "x", "y", points=3).orderBy("g", "point").collect()
    assert len(got) == 9000
    assert [r["fitted"] for r in got[3:6]] == pytest.approx([1, 9.5**2 + 1, 19**2 + 1])
