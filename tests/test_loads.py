"""Merging extract loads in any order and into a stored table.  All rows are made up for the tests."""

import datetime as dt
import itertools

import pytest

from scoreloom.plans import loads

SCHEMA = "individual_original_skey long, organization_skey long, campaign_group int, ac_product_skey long, billtype string, eligage double, loaded_at timestamp_ntz"
JAN, FEB, MAR = (dt.datetime(2017, m, 1, 0, 0, 0, 5) for m in (1, 2, 3))
LOADS = [
    [(1, 1, 201701, 7, "LIST", 40.0, JAN), (2, 1, 201701, 7, None, None, JAN), (2, 1, 201701, 7, "LIST", None, JAN)],
    [(1, 1, 201701, 7, None, 41.0, MAR), (1, 1, 201701, 7, "LIST", 40.0, JAN), (3, 1, 201701, 7, "null", 0.0, FEB)],
    [(3, 1, 201701, 7, None, -0.0, FEB), (1, 1, 201702, 7, "LIST", 40.0, JAN), (1, 1, 201701, 7, "LIST", 40.0, FEB)],
]
EXPECTED = [
    (1, 1, 201701, 7, None, 41.0, MAR, 3, JAN),  # the later NULL replaces the earlier value
    (1, 1, 201702, 7, "LIST", 40.0, JAN, 1, JAN),
    (2, 1, 201701, 7, "LIST", None, JAN, 2, JAN),  # same load time: NULL comes last
    (3, 1, 201701, 7, "null", 0.0, FEB, 2, FEB),
]


def rows(merged):
    return sorted(map(tuple, loads.audience(merged).collect()), key=lambda r: r[:4])


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_loads_in_any_order_and_twice(spark, order):
    merged = None
    for k in (*order, order[0]):
        merged = loads.merge_loads(spark.createDataFrame(LOADS[k], SCHEMA), merged)
    assert rows(merged) == EXPECTED


def test_rows_are_exchanged_once_and_as_they_are(spark):
    load = spark.createDataFrame(LOADS[0], SCHEMA)
    stored = spark.createDataFrame(loads.merge_loads(load).collect(), loads.merge_loads(load).schema)
    for merged in (None, stored):
        plan = loads.audience(loads.merge_loads(load, merged))._jdf.queryExecution().executedPlan().toString()
        above, below = plan.split("Exchange hashpartitioning")
        assert "Aggregate" in above and "md5" in above
        assert "Aggregate" not in below and "md5" not in below


def test_broken_keys_and_copies(spark):
    """Contacts with null keys or without a load time are merged like all others."""
    row = (None, 1, None, 7, "LIST", None, FEB)
    late, timeless = (*row[:4], "DIRECT", 1.0, MAR), (5, 1, 201701, 7, None, None, None)
    load = spark.createDataFrame([row, late, row, timeless, timeless], SCHEMA)
    expected = {(*late, 2, FEB), (*timeless, 1, None)}
    once = loads.merge_loads(load)
    assert set(map(tuple, loads.audience(once).collect())) == expected
    assert set(map(tuple, loads.audience(loads.merge_loads(load, once)).collect())) == expected
    assert loads.merge_loads(load.where("false")).count() == 0


def test_stored_audience(spark, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS audiences")
    load = lambda k: spark.createDataFrame(LOADS[k], SCHEMA)
    assert loads.take_in_load(load(0), "audiences.merged") is None
    before = rows(spark.table("audiences.merged"))
    with monkeypatch.context() as broken:
        broken.setattr(loads, "replace_table", lambda *_: 1 / 0)  # made to fail
        with pytest.raises(ZeroDivisionError):
            loads.take_in_load(load(1), "audiences.merged")
    assert rows(spark.table("audiences.merged")) == before
    kept = loads.take_in_load(load(1), "audiences.merged")
    assert rows(spark.table(kept)) == before
    assert loads.take_in_load(load(1), "audiences.merged") is None  # nothing new
    loads.take_in_load(load(2), "audiences.merged")
    assert rows(spark.table("audiences.merged")) == EXPECTED
