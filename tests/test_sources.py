"""CSV input, name normalization and the column operators."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scoreloom.operators.columns import cast_columns, conform, drop_incomplete, filter_rows, keep_columns, rename_columns, route
from scoreloom.operators.panel import center, lag_difference
from scoreloom.sources.tables import normalize_names, read_csv


@pytest.fixture
def csv_path():
    # A made-up reading file: quoted headers with spaces, CR-only line endings, NA for missing.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "readings.csv")
    with open(path, "wb") as fh:
        fh.write(b'"Reactor Number","Time ","Sand","Biomass "\r1,0,PZS,1.5\r2,7,GWS,NA\r3,14,RWS,2.25')
    return path


def test_read_csv_with_cr_endings(spark, csv_path):
    df = read_csv(spark, csv_path)
    assert df.columns == ["reactor_number", "time", "sand", "biomass"]
    rows = sorted(df.collect())
    assert len(rows) == 3 and rows[1]["biomass"] is None and rows[2]["biomass"] == 2.25


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_names(df)


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "x", 2.0), (2, None, None)], "k int, s string, v double")
    assert keep_columns(df, ["v", "k"]).columns == ["v", "k"]
    assert keep_columns(df, ["v", "zzz", "k"], strict=False).columns == ["k", "v"]
    with pytest.raises(ValueError):
        keep_columns(df, ["zzz"])
    assert rename_columns(df, {"s": "t", "missing": "m"}).columns == ["k", "t", "v"]
    assert dict(cast_columns(df, {"k": "bigint"}).dtypes)["k"] == "bigint"
    shaped = conform(df, [("id", "bigint"), ("v", "double"), ("note", "string")], {"id": F.col("k")})
    assert shaped.columns == ["id", "v", "note"] and shaped.where("note IS NOT NULL").count() == 0
    assert filter_rows(df, "s", ["x", "y"]).count() == 1 and filter_rows(df, "k", 2).count() == 1
    assert drop_incomplete(df).count() == 1 and drop_incomplete(df, ["k"]).count() == 2


def test_route_special_standard_and_null(spark):
    df = spark.createDataFrame([(7,), (8,), (None,)], "c int")
    got = dict((r["c"], r["r"]) for r in df.select("c", route(F.col("c"), [7], F.lit("a"), F.lit("b")).alias("r")).collect())
    assert got == {7: "a", 8: "b", None: None}


def test_lag_and_center(spark):
    df = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 4.0), ("t", 1, 10.0)], "id string, visit int, v double")
    lagged = {(r["id"], r["visit"]): r["v_change"] for r in lag_difference(df, ["id"], ["visit"], "v").collect()}
    assert lagged == {("s", 1): None, ("s", 2): 3.0, ("t", 1): None}
    centred = sorted(r["v"] for r in center(df, ["v"]).collect())
    assert centred == pytest.approx([-4.0, -1.0, 5.0])
