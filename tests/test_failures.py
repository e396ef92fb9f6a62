"""Odd inputs end in the same result on every path, or in a clear error."""

import math

import numpy as np
import pytest
from scoreloom.operators.quantiles import grouped_quantiles
from scoreloom.plans.validation import run_compare_job
from scoreloom.sources.tables import read_csv


@pytest.mark.parametrize("ends", ["\r", "\r\n", "\n"])
def test_csv_line_ends_do_not_change_types(spark, tmp_path, ends):
    path = tmp_path / "rows.csv"
    path.write_bytes(("A b,c" + ends + ends.join(f"{k},{k / 2}" for k in range(50)) + ends).encode())
    df = read_csv(spark, f"file://{path}")
    assert df.dtypes == [("a_b", "int"), ("c", "double")] and df.count() == 50


def test_quantiles_narrow_with_infinite_values(spark):
    values = [float(k) for k in range(400)] + [math.inf, -math.inf]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    got = grouped_quantiles(df, ["g"], "v", [0.5], names=["m"], max_window_rows=20).first()
    assert got["m"] == np.median(values)


def test_compare_refuses_repeated_summaries(spark):
    spark.createDataFrame([("A", 1), ("A", 1)], "gains_segment_code string, n_me int").createOrReplaceTempView("twice")
    with pytest.raises(ValueError, match="keep one summary run"):
        run_compare_job(spark, "none", "twice", "twice", 201712)
