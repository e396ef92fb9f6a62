"""Bounded exact quantiles, bands and global ranks against NumPy on small made-up data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreloom.operators.profile import Metric, Source, profile
from scoreloom.operators.quantiles import approx_grouped_quantiles, grouped_quantiles, median_bracket, near_medians
from scoreloom.operators.ranking import band_column, band_cut_points, global_ranks


def _frame(spark, seed=3, n=3000):
    rng = np.random.default_rng(seed)
    g = rng.choice(["a", "b", None], n, p=[0.6, 0.3, 0.1])
    v = np.round(rng.standard_normal(n) * 5, 1)
    w = rng.integers(1, 4, n)
    pdf = pd.DataFrame({"g": g, "v": v, "w": w})
    pdf.loc[rng.integers(0, n, 100), "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    return pdf, df


def _expected(pdf, probs, weighted):
    out = {}
    for key, grp in pdf.groupby("g", dropna=False):
        vals = grp["v"].dropna()
        w = grp.loc[vals.index, "w"] if weighted else pd.Series(1, index=vals.index)
        expanded = np.repeat(vals.to_numpy(), w.to_numpy())
        out[None if isinstance(key, float) else key] = np.quantile(expanded, probs) if len(expanded) else None
    return out


@pytest.mark.parametrize("limit", [2_000_000, 25])
@pytest.mark.parametrize("weighted", [False, True])
def test_grouped_quantiles_match_numpy(spark, limit, weighted):
    pdf, df = _frame(spark)
    probs = [0.05 * j for j in range(1, 20)] + [0.5, 0.25, 0.75]
    got = grouped_quantiles(df, ["g"], "v", probs, weight="w" if weighted else None, max_window_rows=limit, bins=8).toPandas()
    exp = _expected(pdf, probs, weighted)
    assert len(got) == len(exp)
    for _, row in got.iterrows():
        key = row["g"] if isinstance(row["g"], str) else None
        np.testing.assert_allclose([row[f"q{i}"] for i in range(len(probs))], exp[key], rtol=1e-12, atol=1e-12)


def test_single_value_groups_and_all_null(spark):
    df = spark.createDataFrame([("x", 4.0), ("y", None), ("z", 1.0), ("z", 1.0), ("z", 9.0)], "g string, v double")
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got["x"]["q0"] == 4.0 and got["z"]["q0"] == 1.0 and "y" not in got


def test_approx_quantiles_within_rank_error(spark):
    pdf, df = _frame(spark)
    got = approx_grouped_quantiles(df, [], "v", [0.5]).first()["q0"]
    vals = np.sort(pdf["v"].dropna().to_numpy())
    rank = np.searchsorted(vals, got, side="right")
    assert abs(rank - len(vals) / 2) <= 0.001 * len(vals) + 2


def test_bands_ties_cuts_and_nulls(spark):
    vals = [float(x) for x in range(1, 21)] + [20.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    cuts = band_cut_points(df, "v")
    assert cuts == pytest.approx(list(np.quantile([v for v in vals if v is not None], [j / 20 for j in range(1, 20)])))
    banded = df.withColumn("band", band_column(F.col("v"), cuts)).collect()
    by_value = {}
    for r in banded:
        by_value.setdefault(r["v"], set()).add(r["band"])
    assert by_value[None] == {None}
    assert by_value[20.0] == {1}
    ordered = sorted((v, next(iter(b))) for v, b in by_value.items() if v is not None)
    assert all(len(b) == 1 for b in by_value.values())
    assert all(b1 >= b2 for (_, b1), (_, b2) in zip(ordered, ordered[1:]))
    on_cut = [c for c in cuts if c in by_value]
    for c in on_cut:
        assert next(iter(by_value[c])) == 1 + sum(k > c for k in cuts)


def test_global_ranks_with_ties_and_chunks(spark):
    vals = [3.0] * 7 + [1.0, 2.0, 2.0, 5.0] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = sorted((r["rank"], r["value"]) for r in global_ranks(df, "v", chunk=2, bucket_values=2).collect())
    assert [g[0] for g in got] == list(range(1, 12))
    assert [g[1] for g in got] == sorted(v for v in vals if v is not None)


def test_bracketed_medians_exchange_few_values(spark):
    """Medians of large groups equal NumPy's, while only a small part of the values is ranked."""
    rng = np.random.default_rng(1)
    n = 40_000
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], n, p=[0.7, 0.2998, 0.0002]), "x": np.round(rng.standard_normal(n) * 1e3, 3), "y": np.floor(rng.exponential(3, n))})
    pdf.loc[rng.integers(0, n, 500), "x"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("x", F.when(F.isnan("x"), None).otherwise(F.col("x"))).withColumn("z", F.lit(None).cast("double")).cache()
    metrics = [Metric("X", "x", "x", None), Metric("Y", "y", "y", 1), Metric("Z", "z", "z", None)]
    got = {r["g"]: r for r in profile([Source(df, metrics)], ["g"], direct_rows=0).collect()}
    for g, rows in pdf.groupby("g"):
        assert got[g]["median_x"] == np.median(rows["x"].dropna()) and got[g]["median_y"] == np.median(rows["y"])
        assert got[g]["n_x"] == rows["x"].notna().sum() and got[g]["median_z"] is None and got[g]["n_z"] == 0
    brackets = df.groupBy("g").agg(median_bracket(F.col("x")).alias("bracket_x"))
    ranked = near_medians(df, ["g"], {"x": F.col("x")}, brackets).where("value is not null").groupBy("g", "value").count().count()
    assert ranked < n / 50
