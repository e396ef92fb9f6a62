"""Repairing repeated appends: the divisor, rows that rightly repeat, and the safe swap of the stored table."""

import math

import pytest
from pyspark.sql import functions as F

from scoreloom.plans import repair

SCHEMA = "score_model_skey long, person long, score double"


def made_up_facts():
    """Run 1 appended once with a repeat, run 2 three times with a row that repeats twice, run 3 twice, all rows NULL-bearing."""
    once = [(1, 1, 0.5), (1, 1, 0.5), (1, 2, None)]
    thrice = [(2, 1, 0.5), (2, 1, 0.5), (2, 3, 0.1)] * 3
    return once + thrice + [(3, 1, None)] * 2


@pytest.mark.parametrize("numbers", [[6, 4], [7], [12, 18, 27], [10**12, 10**12 - 1], [8, 8, 16]])
def test_greatest_common_divisor(spark, numbers):
    got = spark.range(1).select(repair.greatest_common_divisor(F.array(*[F.lit(n) for n in numbers]))).first()[0]
    assert got == math.gcd(*numbers)


def test_repair_keeps_rightful_repeats(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES", 1)  # copies spread over several portions
    facts, report = repair.repair_facts(spark.createDataFrame(made_up_facts(), SCHEMA))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, facts.collect()), key=key) == sorted(
        [(1, 1, 0.5), (1, 1, 0.5), (1, 2, None), (2, 1, 0.5), (2, 1, 0.5), (2, 3, 0.1), (3, 1, None)], key=key)
    assert sorted(map(tuple, report.collect())) == [(2, 3, 6), (3, 2, 1)]
    assert repair.repair_facts(facts)[1].count() == 0


def test_stored_table_is_swapped_or_left_alone(spark, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS repaired")
    spark.createDataFrame(made_up_facts(), SCHEMA).write.saveAsTable("repaired.score_fact")
    fact = lambda: spark.table("repaired.score_fact")

    with monkeypatch.context() as broken:  # the new table cannot take the old one's place
        broken.setattr(type(spark), "sql", _failing_on(type(spark).sql, "_new_"))
        with pytest.raises(RuntimeError):
            repair.run_repair_job(spark, "repaired")
    assert fact().count() == len(made_up_facts())

    assert sorted(map(tuple, repair.run_repair_job(spark, "repaired").collect())) == [(2, 3, 6), (3, 2, 1)]
    assert fact().count() == 7
    assert repair.run_repair_job(spark, "repaired").count() == 0 and fact().count() == 7
    kept = [t.name for t in spark.catalog.listTables("repaired") if "_before_" in t.name]
    assert [spark.table(f"repaired.{t}").count() for t in kept] == [len(made_up_facts())]


def _failing_on(sql, word):
    def run(self, statement, *args, **options):
        if statement.startswith("ALTER TABLE") and word in statement.split(" RENAME ")[0]:
            raise RuntimeError("made to fail")
        return sql(self, statement, *args, **options)

    return run
