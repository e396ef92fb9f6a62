"""Properties: self-comparison raises no change flags, quantiles ignore partitioning, reshaping round-trips."""

import numpy as np
from pyspark.sql import functions as F

from conftest import data
from scoreloom.operators.quantiles import grouped_quantiles
from scoreloom.operators.reshape import melt, pivot_times
from scoreloom.plans import reactor, validation


def test_summary_compared_with_itself_has_no_change_flags(spark):
    t = validation.ValidationTables.load(spark, data("sf0.01"))
    summary = validation.segment_summary(t.fact, t.segments, t.extract, 201711)
    report = validation.drift_report(summary, summary, two_sided=True)
    flags = report.agg(
        F.sum("count_pct_chg_flag"), F.sum("avg_pct_chg_flag"), F.sum("median_pct_chg_flag"),
        F.sum(F.when(F.col("total_flag") != F.col("size_flag"), 1).otherwise(0)),
    ).first()
    assert list(flags) == [0, 0, 0, 0]


def test_quantiles_ignore_partitioning(spark):
    readings = reactor.load_readings(spark, data("sf0.01"))
    probs = [0.1, 0.5, 0.9]
    a = grouped_quantiles(readings, ["time"], "respiration", probs).toPandas().sort_values("time")
    b = grouped_quantiles(readings.repartition(13), ["time"], "respiration", probs).toPandas().sort_values("time")
    c = grouped_quantiles(readings.coalesce(1), ["time"], "respiration", probs).toPandas().sort_values("time")
    for other in (b, c):
        np.testing.assert_array_equal(a[["q0", "q1", "q2"]].to_numpy(), other[["q0", "q1", "q2"]].to_numpy())


def test_melt_then_pivot_round_trips(spark):
    wide = reactor.time_pivot(reactor.load_readings(spark, data("odd")))
    cols = [f"biomass_t{t}" for t in reactor.TIMES]
    keys = ["site_id", "year", "reactor_number"]
    long = melt(wide, keys, cols, "column", "value").withColumn(
        "time", F.regexp_extract("column", r"_t(\d+)$", 1).cast("int")
    )
    back = pivot_times(long, keys, "time", {"value": "biomass"}, reactor.TIMES)
    diff = wide.select(*keys, *cols).exceptAll(back.select(*keys, *cols))
    assert diff.count() == 0 and back.count() == wide.count()
