"""A campaign's full cycle: score both products, append facts, summarize, compare.

The table-writing jobs run their stages strictly one after another: each
append is an action that completes before the next stage is planned, so a
failed scoring run leaves the summary and report untouched.  The
``*_job`` functions compute the same results as DataFrames over a source
folder without writing, by adding the new runs' facts to the stored ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.execution import materialize, releases_caches
from scoreloom.operators.inference import Model
from scoreloom.plans.scoring import NONCONTRIBUTORY, PROSPECTIVE, ScoringTables, run_scoring_job, score_run
from scoreloom.plans.validation import (
    ValidationTables,
    drift_report,
    run_summary_job,
    segment_summaries,
    segment_summary,
    split_campaigns,
)
from scoreloom.sources.sinks import create_if_absent
from scoreloom.sources.tables import load_table


def facts_with_new_runs(spark: SparkSession, source: str, campaign: int) -> DataFrame:
    """Stored score facts plus the non-contributory and prospective runs of ``campaign``.

    Only the new runs are kept in memory; the stored history stays a lazy scan
    that the summary filters by segment key.  The two runs are independent, so
    their small planning jobs (key lookups, size checks, cut points) are
    submitted from two threads and run side by side.
    """
    tables = ScoringTables.load(spark, source)
    stored = load_table(spark, source, "score_fact")
    with ThreadPoolExecutor(max_workers=2) as pool:
        runs = list(pool.map(lambda cfg: materialize(score_run(tables, campaign, cfg)), (NONCONTRIBUTORY, PROSPECTIVE)))
    out = stored
    for r in runs:
        out = out.unionByName(r.select(*stored.columns))
    return out


def campaign_scoring_run_job(spark: SparkSession, source: str, campaign: int = 201712) -> DataFrame:
    """Segment summary of ``campaign`` over the stored facts plus both new scoring runs."""
    t = ValidationTables.load(spark, source)
    return segment_summary(facts_with_new_runs(spark, source, campaign), t.segments, t.extract, campaign)


def campaign_validation_cycle_job(spark: SparkSession, source: str, new: int = 201712, old: int = 201711) -> DataFrame:
    """Drift report of ``new`` against ``old`` after scoring ``new`` into the facts."""
    t = ValidationTables.load(spark, source)
    fact = facts_with_new_runs(spark, source, new)
    return drift_report(*split_campaigns(segment_summaries(fact, t.segments, t.extract, [new, old]), new, old))


@releases_caches
def run_campaign_scoring(
    spark: SparkSession, source_db: str, target_db: str, campaign: int, noncontributory: Model, prospective: Model, partitions: int | None = None
) -> DataFrame:
    """Score both products into ``target_db.score_fact``, then append the summary to ``target_db.sf_summary``.

    Each scoring job has its own models, as ``run_scoring_job`` takes them.  The
    summary reads the enlarged ``target_db.score_fact`` with the segments and extract
    of ``source_db``, and starts only after both appends finished.
    """
    if noncontributory is None or prospective is None:
        raise ValueError("both scoring jobs need models")
    run_scoring_job(spark, source_db, target_db, campaign, NONCONTRIBUTORY, noncontributory, partitions)
    run_scoring_job(spark, source_db, target_db, campaign, PROSPECTIVE, prospective, partitions)
    return run_summary_job(spark, source_db, target_db, campaign)


@releases_caches
def run_validation_cycle(
    spark: SparkSession, source_db: str, target_db: str, new: int, old: int, noncontributory: Model, prospective: Model, partitions: int | None = None
) -> DataFrame:
    """Score and summarize ``new``, then create ``target_db.validation_report_<new>`` against ``old`` if absent."""
    new_summary = run_campaign_scoring(spark, source_db, target_db, new, noncontributory, prospective, partitions)
    old_summary = segment_summary(
        spark.table(f"{target_db}.score_fact"),
        load_table(spark, source_db, "score_segment"),
        load_table(spark, source_db, "scoring_extract"),
        old,
    )
    report = materialize(drift_report(new_summary, old_summary), reliable=True)
    create_if_absent(report, f"{target_db}.validation_report_{new}")
    return report
