"""Drift flags on hand-made summaries, and truncated medians."""

import pytest
from pyspark.sql import functions as F

from scoreloom.operators.quantiles import grouped_quantiles
from scoreloom.operators.profile import truncated
from scoreloom.plans.validation import EXTRACT_METRICS, FACT_METRICS, SUMMARY_COLUMNS, drift_report


def _summary(spark, code, counts, campaign, aqm=100):
    values = {c: None for c in SUMMARY_COLUMNS}
    values.update(gains_segment_code=code, gains_segment_description=f"segment {code}", campaign_group=campaign)
    for m in FACT_METRICS + EXTRACT_METRICS:
        values[f"n_{m.suffix}"] = counts
        values[f"avg_{m.suffix}"] = float(counts)
        values[f"median_{m.suffix}"] = float(counts)
    values["n_aqm"] = aqm
    schema = ", ".join(
        f"{c} {'string' if c.startswith('gains') else 'int' if c == 'campaign_group' else 'bigint' if c.startswith('n_') else 'double'}"
        for c in SUMMARY_COLUMNS
    )
    return spark.createDataFrame([tuple(values[c] for c in SUMMARY_COLUMNS)], schema)


CASES = [(100, 102, 0.02, 0, 0, 0), (100, 103, 0.03, 1, 0, 1), (100, 50, -0.5, 0, 0, 1),
         (0, 5, None, 0, 0, 0), (100_000, 100_000, 0.0, 0, 0, 0), (100_000, 100_001, 0.00001, 0, 10, 0)]


@pytest.mark.parametrize("old,new,change,flag,size,two_sided_flag", CASES)
def test_count_drift(spark, old, new, change, flag, size, two_sided_flag):
    for two_sided, expected in ((False, flag), (True, two_sided_flag)):
        rep = drift_report(_summary(spark, "s1", new, 2, aqm=old), _summary(spark, "s1", old, 1, aqm=old), two_sided=two_sided)
        me = rep.where(F.col("variable") == "ME").first()
        assert (me["count_pct_chg"] is None) if change is None else me["count_pct_chg"] == pytest.approx(change)
        assert me["count_pct_chg_flag"] == expected and me["size_flag"] == size
        assert me["total_flag"] == me["size_flag"] + me["count_pct_chg_flag"] + me["avg_pct_chg_flag"] + me["median_pct_chg_flag"]


def test_pp_count_change_divides_by_old_aqm_count(spark):
    rep = drift_report(_summary(spark, "s", 103, 2, aqm=7), _summary(spark, "s", 100, 1, aqm=50))
    pp = rep.where(F.col("variable") == "PP").first()
    assert pp["count_pct_chg"] == pytest.approx(3 / 50)
    rep0 = drift_report(_summary(spark, "s", 103, 2), _summary(spark, "s", 100, 1, aqm=0))
    assert rep0.where(F.col("variable") == "PP").first()["count_pct_chg"] is None


def test_one_sided_segments(spark):
    new = _summary(spark, "a", 10, 2).unionByName(_summary(spark, "b", 10, 2))
    old = _summary(spark, "a", 10, 1).unionByName(_summary(spark, "c", 10, 1))
    assert drift_report(new, old).count() == 12
    full = drift_report(new, old, how="full")
    assert full.count() == 36
    c = full.where("gains_segment_code = 'c' AND variable = 'ME'").first()
    assert c["count"] is None and c["count_pct_chg_flag"] == 0 and c["gains_segment_description"] == "segment c"


@pytest.mark.parametrize("values,scale,median", [
    ([1.0, 2.0, 3.0, 10.0], 10**8, 2.5), ([0.29], 10**8, 0.28999999), ([30.9, 31.9], 1, 30.5), ([-1.9], 1, -1.0),
])
def test_truncated_medians(spark, values, scale, median):
    df = spark.createDataFrame([(v,) for v in values], "x double").select(truncated("x", scale).alias("t"))
    got = grouped_quantiles(df, [], "t", [0.5]).first()["q0"] / scale
    assert got == pytest.approx(median, abs=1e-12)


def test_all_null_median(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double").select(truncated("x", 10**8).alias("t"))
    assert grouped_quantiles(df, [], "t", [0.5]).count() == 0
