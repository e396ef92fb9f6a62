"""Table-writing jobs over a catalog database: positional appends, reruns, create-once reports."""

import pytest
from pyspark.sql import functions as F

from conftest import data
from scoreloom.plans.cycle import run_validation_cycle
from scoreloom.plans.scoring import FACT_NAMES, PROSPECTIVE, UNTRAINED, run_scoring_job
from scoreloom.plans.validation import run_compare_job, run_summary_job
from scoreloom.sources.sinks import append_table, create_if_absent

TABLES = ["scoring_extract", "score_fact", "score_segment", "profit_factors", "product_keys", "score_models"]


@pytest.fixture(scope="module")
def databases(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS src")
    spark.sql("CREATE DATABASE IF NOT EXISTS tgt")
    for t in TABLES:
        spark.read.parquet(f"{data('sf0.001')}/{t}.parquet").write.mode("overwrite").saveAsTable(f"src.{t}")
    spark.table("src.score_fact").write.mode("overwrite").saveAsTable("tgt.score_fact")
    return "src", "tgt"


def test_append_is_positional(spark, databases):
    spark.sql("CREATE TABLE tgt.pairs (a string, b string) USING parquet")
    append_table(spark.createDataFrame([("x", "y")], "b string, a string"), "tgt.pairs", ["a", "b"])
    append_table(spark.createDataFrame([("x", "y")], "b string, a string"), "tgt.pairs")
    assert sorted(tuple(r) for r in spark.table("tgt.pairs").collect()) == [("x", "y"), ("y", "x")]


def test_create_if_absent_keeps_existing(spark, databases):
    assert create_if_absent(spark.createDataFrame([(1,)], "v int"), "tgt.once")
    assert not create_if_absent(spark.createDataFrame([(2,)], "v int"), "tgt.once")
    assert [r["v"] for r in spark.table("tgt.once").collect()] == [1]


def test_scoring_rerun_appends_again(spark, databases):
    src, tgt = databases
    before = spark.table(f"{tgt}.score_fact").count()
    rows = run_scoring_job(spark, src, tgt, 201712, PROSPECTIVE, UNTRAINED).count()
    run_scoring_job(spark, src, tgt, 201712, PROSPECTIVE, UNTRAINED)
    assert spark.table(f"{tgt}.score_fact").count() == before + 2 * rows
    assert spark.table(f"{tgt}.score_fact").columns == FACT_NAMES


def test_missing_model_key_fails_before_writing(spark, databases):
    src, tgt = databases
    before = spark.table(f"{tgt}.score_fact").count()
    with pytest.raises(LookupError):
        run_scoring_job(spark, src, tgt, 199001, PROSPECTIVE, UNTRAINED)
    assert spark.table(f"{tgt}.score_fact").count() == before


def test_summary_and_compare(spark, databases):
    src, tgt = databases
    run_summary_job(spark, src, tgt, 201711, fact_db=src)
    run_summary_job(spark, src, tgt, 201710, fact_db=src)
    hist = spark.table(f"{tgt}.sf_summary")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW new_s AS SELECT * FROM {tgt}.sf_summary WHERE campaign_group = 201711")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW old_s AS SELECT * FROM {tgt}.sf_summary WHERE campaign_group = 201710")
    first = run_compare_job(spark, tgt, "new_s", "old_s", 201711).count()
    common = spark.table("new_s").select("gains_segment_code").intersect(spark.table("old_s").select("gains_segment_code")).count()
    assert hist.count() == spark.table("new_s").count() + spark.table("old_s").count()
    assert spark.table(f"{tgt}.validation_report_201711").count() == first == 12 * common
    run_compare_job(spark, tgt, "old_s", "new_s", 201711)
    assert spark.table(f"{tgt}.validation_report_201711").count() == first


def test_validation_cycle(spark, databases):
    src, tgt = databases
    report = run_validation_cycle(spark, src, tgt, 201712, 201711, UNTRAINED, UNTRAINED)
    assert spark.table(f"{tgt}.validation_report_201712").count() == report.count()
    assert spark.table(f"{tgt}.sf_summary").where(F.col("campaign_group") == 201712).count() > 0
