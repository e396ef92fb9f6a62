"""Taking repeated appends of whole scoring runs out of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.execution import collect_bounded, materialize, releases_caches
from scoreloom.sources.sinks import replace_table
from scoreloom.sources.tables import load_table

#: Scoring runs a fact table may hold; their keys reach the driver.
RUNS = 100_000
#: Copies of one row written by one task.
COPIES = 100_000


def greatest_common_divisor(numbers: Column) -> Column:
    """The greatest common divisor of an array of positive longs."""
    pair = lambda a, b: F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    # Euclid's algorithm takes at most 92 steps for longs
    step = lambda p, _: F.when(p["b"] == 0, p).otherwise(pair(p["b"], F.try_mod(p["a"], p["b"])))
    divisor = lambda a, b: F.aggregate(F.sequence(F.lit(1), F.lit(92)), pair(a, b), step)["a"]
    return F.aggregate(numbers, F.lit(0).cast("long"), divisor)


def counted_rows(fact: DataFrame) -> DataFrame:
    """Distinct fact rows with the number of their ``_copies``."""
    return fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_appends(counted: DataFrame) -> DataFrame:
    """Runs appended more than once: ``appended`` (how often) and the ``removed_rows`` that a repair takes out.

    A run was appended k times if k is the greatest common divisor of its rows' copies.
    Distinct numbers of copies are few: a run of n rows has at most the root of 2 n.
    """
    runs = counted.groupBy("score_model_skey").agg(F.collect_set("_copies").alias("_sizes"), F.sum("_copies").alias("_rows"))
    times = greatest_common_divisor(F.col("_sizes"))
    return runs.select("score_model_skey", times.alias("appended"), "_rows").where("appended > 1").select(
        "score_model_skey", "appended", F.expr("_rows - _rows div appended").alias("removed_rows"))


def repair_facts(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facts with every run appended once, and the report of ``repeated_appends``.

    Rows that repeat within a single append stay repeated.  Runs that need no repair are
    passed through as they were read.
    """
    counted = materialize(counted_rows(fact), reliable=True)
    report = materialize(repeated_appends(counted), reliable=True)
    found = collect_bounded(report.select("score_model_skey", "appended"), RUNS, "repeated runs")
    if not found:
        return fact, report
    keys = [r["score_model_skey"] for r in found]
    times = F.broadcast(report.select("score_model_skey", "appended"))
    halved = counted.where(F.col("score_model_skey").isin(keys)).join(times, "score_model_skey").withColumn("_copies", F.expr("_copies div appended"))
    portions = halved.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES).cast("long"))))
    if halved.where(F.col("_copies") > COPIES).limit(1).count():
        portions = portions.repartition("_from", *fact.columns)
    repaired = portions.withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_copies"), F.col("_from") + COPIES) - 1)))
    return fact.where(~F.col("score_model_skey").isin(keys)).unionByName(repaired.select(fact.columns)), report


@releases_caches
def run_repair_job(spark: SparkSession, target_db: str) -> DataFrame:
    """Repair ``target_db.score_fact`` in place; returns a row per repaired run with its appends and removed rows.

    The old table stays readable until the repaired one is complete, and is kept under the
    name that ``replace_table`` gives it.  Nothing is written if no run was appended twice.
    """
    facts, report = repair_facts(spark.table(f"{target_db}.score_fact"))
    rows = collect_bounded(report, RUNS, "repeated runs")
    if rows:
        replace_table(facts, f"{target_db}.score_fact")
    return spark.createDataFrame(rows, report.schema)


def repaired_facts_job(spark: SparkSession, source: str) -> DataFrame:
    """The stored facts without repeated appends."""
    return repair_facts(load_table(spark, source, "score_fact"))[0]
