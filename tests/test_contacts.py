"""Running totals over range buckets, and shift of audiences without rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data
from scoreloom.operators.ranking import running_totals
from scoreloom.plans.contacts import audience_shift
from scoreloom.sources.tables import load_table


@pytest.mark.parametrize("bucket_rows", [50, 10_000])
def test_running_totals_over_buckets(spark, bucket_rows):
    rng = np.random.default_rng(4)
    rows = [(int(i), "ab"[i % 2], float(v), None if i % 7 == 0 else int(i)) for i, v in enumerate(rng.integers(0, 5, 600))]
    df = spark.createDataFrame(rows, "id long, g string, v double, cost long")
    for within in ([], ["g"]):
        got = running_totals(df, [-F.col("v"), F.col("id")], {"spent": F.col("cost")}, within, bucket_rows=bucket_rows).collect()
        assert len(got) == len(rows)
        for group in ("a", "b") if within else ("ab",):
            rank = spent = 0
            mine = {r["id"]: r for r in got}
            for i, g, v, cost in sorted(rows, key=lambda r: (-r[2], r[0])):
                if g in group:
                    rank, spent = rank + 1, spent + (cost or 0)
                    assert (mine[i]["rank"], mine[i]["spent"]) == (rank, spent)


def test_shift_between_extremes(spark):
    extract = load_table(spark, data("odd"), "scoring_extract")
    same = {r["attribute"]: r for r in audience_shift(extract, extract).collect()}
    assert len(same) == 12 and all(r["shift"] == pytest.approx(0, abs=1e-12) for r in same.values())
    none = audience_shift(extract, extract.where("false")).collect()
    assert all(r["shift"] is None and r["n_old"] == 0 and r["null_share_old"] is None for r in none)
    other = audience_shift(extract, extract.withColumns({"billtype": F.lit("else"), "eligage": F.lit(1e6)})).collect()
    other = {r["attribute"]: r for r in other}
    assert other["billtype"]["shift"] == pytest.approx(1) and other["billtype"]["unseen_new"] == other["billtype"]["n_new"]
    assert other["eligage"]["shift"] == pytest.approx(1) and other["eligage"]["unseen_new"] is None
