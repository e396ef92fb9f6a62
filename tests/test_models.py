"""Linear and mixed models against dense NumPy computations on the same rows."""

import math

import numpy as np
import pytest

from conftest import data
from scoreloom.plans import cohort, reactor


def _lstsq_kept(X):
    kept = []
    for j in range(X.shape[1]):
        cand = kept + [j]
        if np.linalg.matrix_rank(X[:, cand], tol=1e-8 * max(1.0, np.abs(X).max())) == len(cand):
            kept.append(j)
    return kept


def test_anova_f_statistic(spark):
    df = reactor.growth_model_anova_job(spark, data("sf0.001")).collect()
    full, add = (r for r in sorted(df, key=lambda r: r["model"] != "full"))
    f = ((add["rss"] - full["rss"]) / add["df"]) / (full["rss"] / full["residual_df"])
    assert add["f_value"] == pytest.approx(f) and 0 <= add["p_value"] <= 1


def test_selection_path_decreases_aic(spark):
    path = sorted(reactor.growth_term_selection_job(spark, data("sf0.01")).collect(), key=lambda r: r["step"])
    assert path[0]["dropped"] is None
    assert all(b["aic"] < a["aic"] for a, b in zip(path, path[1:]))


def _dense_deviance(X, y, groups, Zcols, theta, reml):
    q = Zcols.shape[1]
    lam = np.array([[theta[0]]]) if q == 1 else np.array([[theta[0], 0], [theta[1], theta[2]]])
    n, p = X.shape
    XtVX, XtVy, yVy, ld = np.zeros((p, p)), np.zeros(p), 0.0, 0.0
    for g in np.unique(groups):
        m = groups == g
        Z = Zcols[m]
        V = np.eye(m.sum()) + Z @ lam @ lam.T @ Z.T
        Vi = np.linalg.inv(V)
        ld += np.linalg.slogdet(V)[1]
        XtVX += X[m].T @ Vi @ X[m]
        XtVy += X[m].T @ Vi @ y[m]
        yVy += y[m] @ Vi @ y[m]
    beta = np.linalg.solve(XtVX, XtVy)
    r2 = yVy - XtVy @ beta
    if reml:
        return ld + np.linalg.slogdet(XtVX)[1] + (n - p) * (1 + math.log(2 * math.pi * r2 / (n - p))), beta
    return ld + n * (1 + math.log(2 * math.pi * r2 / n)), beta


@pytest.mark.parametrize("reml", [False, True])
def test_random_slope_fit_is_the_dense_optimum(spark, reml):
    table = cohort.visit_table(cohort.load_cohort(spark, data("sf0.001")), "fa_fx")
    fit = cohort.slope_model(table, "fa_fx", cohort.ANISOTROPY_TERMS, reml=reml)
    pdf = table.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.totalyearseducation, pdf.age])
    Z = np.column_stack([np.ones(len(pdf)), pdf.age])
    dev, beta = _dense_deviance(X, pdf.fa_fx.to_numpy(), pdf.reggieid.to_numpy(), Z, fit.theta, reml)
    assert fit.criterion == pytest.approx(dev, rel=1e-9, abs=1e-7)
    np.testing.assert_allclose(fit.beta, beta, rtol=1e-7)
    for step in np.eye(3) * 1e-3:
        assert _dense_deviance(X, pdf.fa_fx.to_numpy(), pdf.reggieid.to_numpy(), Z, fit.theta + step, reml)[0] >= dev - 1e-6
        assert _dense_deviance(X, pdf.fa_fx.to_numpy(), pdf.reggieid.to_numpy(), Z, fit.theta - step, reml)[0] >= dev - 1e-6


def test_random_intercept_job_matches_dense_reml(spark):
    rows = {r["term"]: r for r in reactor.random_intercept_job(spark, data("sf0.001")).collect()}
    fixed = [t for t in rows if t not in ("group_sd", "residual_sd", "reml_criterion")]
    design = {k: reactor.factorial_design()[k] for k in fixed}
    r = reactor.load_readings(spark, data("sf0.001")).where("time = 0")
    pdf = r.select("site_id", "reactor_number", "biomass", *[c.alias(k) for k, c in design.items()]).dropna().toPandas()
    X, yv = pdf[fixed].to_numpy(float), pdf.biomass.to_numpy()
    groups = (pdf.site_id.astype(str) + "_" + pdf.reactor_number.astype(str)).to_numpy()
    theta = rows["group_sd"]["estimate"] / rows["residual_sd"]["estimate"]
    dev, beta = _dense_deviance(X, yv, groups, np.ones((len(pdf), 1)), [theta], True)
    assert rows["reml_criterion"]["estimate"] == pytest.approx(dev, rel=1e-9)
    np.testing.assert_allclose([rows[t]["estimate"] for t in fixed], beta, rtol=1e-7, atol=1e-9)
    grid = [_dense_deviance(X, yv, groups, np.ones((len(pdf), 1)), [t], True)[0] for t in np.linspace(0, 3, 31)]
    assert dev <= min(grid) + 1e-6


def test_nested_fits_from_shared_moments_equal_separate_fits(spark):
    table = cohort.visit_table(cohort.load_cohort(spark, data("sf0.001")), "md_cgh_l")
    extra = ["familyhistory_1", "age_x_familyhistory_1"]
    small, large = cohort.nested_ml_fits(table, "md_cgh_l", cohort.DIFFUSIVITY_TERMS, extra)
    alone_small = cohort.slope_model(table, "md_cgh_l", cohort.DIFFUSIVITY_TERMS, reml=False)
    alone_large = cohort.slope_model(table, "md_cgh_l", cohort.DIFFUSIVITY_TERMS + extra, reml=False)
    assert small.criterion == pytest.approx(alone_small.criterion, rel=1e-9)
    assert large.criterion == pytest.approx(alone_large.criterion, rel=1e-9)
    np.testing.assert_allclose(large.beta, alone_large.beta, rtol=1e-6, atol=1e-10)
