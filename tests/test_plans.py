"""Plan shape: lookups broadcast, filters reach the scan, native operators stay on the JVM."""

from conftest import data
from scoreloom.plans import reactor, scoring, validation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_broadcasts_lookups_and_pushes_filters(spark):
    econ = scoring.contact_economics_job(spark, data("sf0.001"))
    plan = _plan(econ)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(campaign_group), EqualTo(campaign_group,201712), In(ac_product_skey" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_summary_scans_prune_columns(spark):
    summary = validation.segment_summary_job(spark, data("sf0.001"))
    plan = _plan(summary)
    assert "BroadcastHashJoin" in plan
    assert "quoted_premium" not in plan and "organization_name" not in plan


def test_readings_check_reports(spark):
    checked = reactor.check_readings(spark, data("odd"))
    assert checked.readings.count() == spark.read.parquet(f"{data('odd')}/reactor_readings.parquet").count()
    assert all(r["n_rows"] > 1 for r in checked.repeated_keys.collect())
    for r in checked.unknown_levels.collect():
        assert r["sand"] not in reactor.SAND_LEVELS or r["water"] not in reactor.WATER_LEVELS
