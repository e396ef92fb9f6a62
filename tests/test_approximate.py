"""Approximate variants stay within their stated error."""

import numpy as np

from conftest import data
from scoreloom.plans import scoring, validation


def test_approximate_bands_are_exact_or_adjacent(spark):
    exact = scoring.profit_bands_job(spark, data("sf0.01")).toPandas()
    approx = scoring.profit_bands_approx_job(spark, data("sf0.01")).toPandas()
    key = ["individual_original_skey", "organization_skey", "ac_product_skey", "present_value_future_profit"]
    e = exact.sort_values(key).reset_index(drop=True)
    a = approx.sort_values(key).reset_index(drop=True)
    assert len(e) == len(a)
    both = e.pentile_number.notna()
    assert (a.pentile_number.isna() == ~both).all()
    assert (np.abs(e.pentile_number[both] - a.pentile_number[both]) <= 1).all()
    ordered = a[both].sort_values("present_value_future_profit")
    assert (np.diff(ordered.pentile_number.to_numpy()) <= 0).all()


def test_approximate_summary_keeps_exact_counts_and_means(spark):
    exact = validation.segment_summary_job(spark, data("sf0.01")).toPandas().set_index("gains_segment_code").sort_index()
    approx = validation.segment_summary_approx_job(spark, data("sf0.01")).toPandas().set_index("gains_segment_code").sort_index()
    assert list(exact.index) == list(approx.index)
    for col in exact.columns:
        if col.startswith(("n_", "avg_")) or col in ("campaign_group", "gains_segment_description"):
            assert (exact[col].isna() == approx[col].isna()).all()
            if col.startswith("avg_"):
                np.testing.assert_allclose(approx[col].dropna(), exact[col].dropna(), rtol=1e-12)
            else:
                assert (exact[col].dropna() == approx[col].dropna()).all()
    for col in [c for c in exact.columns if c.startswith("median_")]:
        assert (exact[col].isna() == approx[col].isna()).all()


def test_approximate_medians_keep_their_rank_error(spark):
    """In every segment, the approximate median's rank is within n / 10000 of the middle one."""
    t = validation.ValidationTables.load(spark, data("sf0.01"))
    approx = {r["gains_segment_code"]: r for r in validation.segment_summary_approx_job(spark, data("sf0.01")).collect()}
    facts = t.fact.join(t.segments.where("campaign_group = 201711"), "score_segment_skey").select("gains_segment_code", "marketing_efficiency", "potential_profit").toPandas()
    for code, rows in facts.groupby("gains_segment_code"):
        for column, suffix in (("marketing_efficiency", "me"), ("potential_profit", "pp")):
            values = np.trunc(rows[column].dropna().to_numpy() * 1e8)
            if code in approx and len(values):
                median = round(approx[code][f"median_{suffix}"] * 1e8)
                below, upto = (values < median - 1).sum(), (values <= median + 1).sum()
                assert below <= len(values) / 2 + 1 and upto >= len(values) / 2 - 1
