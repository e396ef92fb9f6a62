"""Score validation: segment profiles of a campaign and drift between two campaigns.

``segment_summary`` profiles a campaign's score facts by gains segment: count,
mean and exact median of ten fact metrics, plus age and contact counter from
the extract rows of the same people.  ``drift_report`` pairs two summaries
and flags metrics whose count, mean or median moved more than a threshold.

Plan shape: the segment dimension is broadcast after a size check; all fact
metrics are counted and averaged in one aggregation; the medians of all twelve
metrics go through one bounded exact-quantile computation on a long
``(segment, metric, value)`` table.  For age and counter, the fact side is
first reduced to one row per person and segment with a pair count, so the
extract join never multiplies rows and a person's extract rows are weighted
by how many fact rows they meet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.change import change_flag, relative_change, size_flag
from scoreloom.operators.execution import bounded_broadcast, materialize, releases_caches
from scoreloom.operators.profile import Metric, Source, profile, stack_metrics
from scoreloom.sources.sinks import append_table, create_if_absent
from scoreloom.sources.tables import load_table

SEGMENT_ROWS = 1_000_000
#: Segment keys resolved to at most this many values are pushed into the fact scan as an IN list.
SEGMENT_KEYS = 10_000


#: Fact metrics, in summary column order; medians are taken of values truncated at 1e-8.
FACT_METRICS = (
    Metric("ME", "me", "marketing_efficiency", 10**8),
    Metric("AQM", "aqm", "auto_quality_score", 10**8),
    Metric("Score", "score", "model_calculation_number", 10**8),
    Metric("AARP", "aarp", "average_annual_renewal_premium", 10**8),
    Metric("TARP", "tarp", "total_annual_renewal_premium", 10**8),
    Metric("PP", "pp", "potential_profit", 10**8),
    Metric("PVFP", "pvfp", "present_value_future_profit", 10**8),
    Metric("Conversion", "conversion", "conversion_score", 10**8),
    Metric("AUM", "aum", "aum_score", 10**8),
    Metric("Retention", "retention", "retention_score", 10**8),
)
#: Extract metrics, medians of values truncated to integers.
EXTRACT_METRICS = (
    Metric("Age", "age", "eligage", 1),
    Metric("COUNTER", "counter", "numtotall24mo", 1),
)
#: Report order of the twelve metrics.
REPORT_ORDER = ("me", "aqm", "score", "aarp", "tarp", "pp", "pvfp", "age", "counter", "conversion", "aum", "retention")

SUMMARY_COLUMNS = (
    ["gains_segment_code", "gains_segment_description"]
    + [f"n_{m.suffix}" for m in FACT_METRICS]
    + [f"avg_{m.suffix}" for m in FACT_METRICS]
    + [f"median_{m.suffix}" for m in FACT_METRICS]
    + ["n_age", "avg_age", "median_age", "n_counter", "avg_counter", "median_counter", "campaign_group"]
)
REPORT_COLUMNS = [
    "gains_segment_code", "gains_segment_description", "variable", "count", "count_old", "count_pct_chg",
    "avg", "avg_old", "avg_pct_chg", "median", "median_old", "median_pct_chg", "size_flag",
    "count_pct_chg_flag", "avg_pct_chg_flag", "median_pct_chg_flag", "total_flag",
]


def segment_summary(
    fact: DataFrame,
    segments: DataFrame,
    extract: DataFrame,
    campaign: int,
    exact: bool = True,
) -> DataFrame:
    """Count, mean and median of twelve metrics per gains segment of ``campaign`` (39 columns).

    Fact rows belong to the campaign through their segment key; every repeat
    counts.  Age and counter come from the campaign's extract rows joined to
    those fact rows on both person keys, each matching pair counting.
    Segments without extract matches are dropped.  With ``exact=False`` the
    medians are approximate (rank error at most n / 10000 per group).
    """
    return segment_summaries(fact, segments, extract, [campaign], exact)


def segment_summaries(
    fact: DataFrame,
    segments: DataFrame,
    extract: DataFrame,
    campaigns: list[int],
    exact: bool = True,
) -> DataFrame:
    """``segment_summary`` of several campaigns at once, one row per campaign and segment.

    The fact and extract tables are scanned once for all campaigns and every
    aggregation is keyed by ``(campaign_group, gains_segment_code)``.
    """
    keys = ["campaign_group", "gains_segment_code"]
    facts, matched = _profiled_rows(fact, segments, extract, campaigns, keys)
    out = profile(
        [
            Source(facts, FACT_METRICS, carry={"gains_segment_description": F.min("gains_segment_description")}),
            Source(matched, EXTRACT_METRICS, weight="w"),
        ],
        keys,
        exact=exact,
    )
    return out.withColumn("campaign_group", F.col("campaign_group").cast("int")).select(*SUMMARY_COLUMNS)


def _profiled_rows(fact: DataFrame, segments: DataFrame, extract: DataFrame, campaigns: list[int], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The campaigns' fact rows with their segment, and the extract rows of the same people with the fact rows ``w`` that each meets per ``keys``."""
    segs = segments.where(F.col("campaign_group").isin(list(campaigns))).select(
        "score_segment_skey", "campaign_group", "gains_segment_code", "gains_segment_description"
    )
    found = segs.select("score_segment_skey").limit(SEGMENT_KEYS + 1).collect()
    if len(found) <= SEGMENT_KEYS:
        # The same bounded collect proves the dimension small enough to broadcast.
        fact = fact.where(F.col("score_segment_skey").isin([r[0] for r in found if r[0] is not None]))
        dims = F.broadcast(segs)
    else:
        dims = bounded_broadcast(segs, SEGMENT_ROWS)
    own = [k for k in keys if k not in segs.columns]
    needed = ["score_segment_skey", "individual_original_skey", "organization_skey", *own, *(m.column for m in FACT_METRICS)]
    facts = materialize(fact.select(needed).join(dims, "score_segment_skey", "inner"))
    pairs = facts.groupBy("individual_original_skey", "organization_skey", *keys).agg(F.count(F.lit(1)).alias("w"))
    people = extract.where(F.col("campaign_group").isin(list(campaigns))).select(
        "individual_original_skey", "organization_skey", "campaign_group", "eligage", "numtotall24mo"
    )
    return facts, materialize(people.join(pairs, ["individual_original_skey", "organization_skey", "campaign_group"], "inner"))


def product_summary(fact: DataFrame, segments: DataFrame, extract: DataFrame, products: DataFrame, campaign: int) -> DataFrame:
    """``segment_summary`` split by product key, to see which product moved a segment.

    Counts of a segment's products add up to those of the segment.  Age and counter go to the
    product of the fact row; a product without extract matches stays, with counts of 0.
    Segments and descriptions are those of ``segment_summary``; ``product_code`` is NULL for unknown keys.
    """
    keys = ["campaign_group", "gains_segment_code", "ac_product_skey"]
    facts, matched = _profiled_rows(fact, segments, extract, [campaign], keys)
    described = {"gains_segment_description": F.min("gains_segment_description")}
    out = profile([Source(facts, FACT_METRICS, carry=described), Source(matched, EXTRACT_METRICS, weight="w")], keys, how="left")
    segment = Window.partitionBy("gains_segment_code")
    out = out.withColumns({"_matched": F.count("n_age").over(segment), "gains_segment_description": F.min("gains_segment_description").over(segment)})
    codes = products.select("ac_product_skey", "product_code").dropDuplicates(["ac_product_skey"])
    out = out.where("_matched > 0").join(bounded_broadcast(codes), "ac_product_skey", "left").fillna(0, ["n_age", "n_counter"])
    return out.withColumn("campaign_group", F.col("campaign_group").cast("int")).select(
        "gains_segment_code", "ac_product_skey", "product_code", *SUMMARY_COLUMNS[1:])


def drift_report(
    new: DataFrame,
    old: DataFrame,
    threshold: float = 0.02,
    size: int = 100_000,
    two_sided: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Metric-by-metric comparison of two segment summaries, 12 rows per segment (17 columns).

    Summaries pair on ``gains_segment_code``; ``how="full"`` keeps segments
    found on one side only (the other side's values NULL).  Changes are
    ``(new - old) / old``; the PP count change divides by the old AQM count,
    by the report's definition.  Flags: ``size_flag`` 10 for counts above
    ``size``; change flags 1 above ``threshold`` (absolute value when
    ``two_sided``), NULL changes never flag; ``total_flag`` sums the four.
    """
    a = new.select(*[F.col(c).alias(f"new_{c}") for c in new.columns])
    b = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    joined = a.join(b, F.col("new_gains_segment_code") == F.col("old_gains_segment_code"), "full" if how == "full" else "inner")
    code = F.coalesce(F.col("new_gains_segment_code"), F.col("old_gains_segment_code"))
    desc = F.col("new_gains_segment_description")
    if how == "full":
        desc = F.when(F.col("new_gains_segment_code").isNotNull(), desc).otherwise(F.col("old_gains_segment_description"))
    labels = {m.suffix: m.label for m in FACT_METRICS + EXTRACT_METRICS}

    def metric_row(s: str) -> dict:
        n_new, n_old = F.col(f"new_n_{s}"), F.col(f"old_n_{s}")
        count_base = F.col("old_n_aqm") if s == "pp" else n_old
        return {
            "variable": F.lit(labels[s]),
            "count": n_new.cast("long"),
            "count_old": n_old.cast("long"),
            "count_pct_chg": F.try_divide((n_new - n_old).cast("double"), count_base.cast("double")),
            "avg": F.col(f"new_avg_{s}"),
            "avg_old": F.col(f"old_avg_{s}"),
            "avg_pct_chg": relative_change(F.col(f"new_avg_{s}"), F.col(f"old_avg_{s}")),
            "median": F.col(f"new_median_{s}"),
            "median_old": F.col(f"old_median_{s}"),
            "median_pct_chg": relative_change(F.col(f"new_median_{s}"), F.col(f"old_median_{s}")),
        }

    stacked = stack_metrics(
        joined, [code.alias("gains_segment_code"), desc.alias("gains_segment_description")],
        [metric_row(s) for s in REPORT_ORDER],
    )
    flagged = (
        stacked.withColumn("size_flag", size_flag(F.col("count"), size))
        .withColumn("count_pct_chg_flag", change_flag(F.col("count_pct_chg"), threshold, two_sided))
        .withColumn("avg_pct_chg_flag", change_flag(F.col("avg_pct_chg"), threshold, two_sided))
        .withColumn("median_pct_chg_flag", change_flag(F.col("median_pct_chg"), threshold, two_sided))
    )
    total = F.col("size_flag") + F.col("count_pct_chg_flag") + F.col("avg_pct_chg_flag") + F.col("median_pct_chg_flag")
    return flagged.withColumn("total_flag", total.cast("int")).select(*REPORT_COLUMNS)


@dataclass(frozen=True)
class ValidationTables:
    """The tables a summary reads."""

    fact: DataFrame
    segments: DataFrame
    extract: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "ValidationTables":
        return cls(
            fact=load_table(spark, source, "score_fact"),
            segments=load_table(spark, source, "score_segment"),
            extract=load_table(spark, source, "scoring_extract"),
        )


@releases_caches
def run_summary_job(spark: SparkSession, source_db: str, target_db: str, campaign: int, fact_db: str | None = None) -> DataFrame:
    """Summarize ``campaign`` and append it to ``target_db.sf_summary``.

    Facts are read from ``fact_db``, by default ``target_db``, where scoring
    appends them; segments and extract from ``source_db``.  A campaign without
    facts is an error.  A rerun appends the summary again.  Returns the appended rows.
    """
    summary = materialize(segment_summary(
        load_table(spark, fact_db or target_db, "score_fact"), load_table(spark, source_db, "score_segment"),
        load_table(spark, source_db, "scoring_extract"), campaign), reliable=True)
    if summary.isEmpty():
        raise ValueError(f"{fact_db or target_db}.score_fact has no scored contacts of campaign {campaign}")
    append_table(summary, f"{target_db}.sf_summary", SUMMARY_COLUMNS)
    return summary


@releases_caches
def run_compare_job(
    spark: SparkSession, target_db: str, new: str, old: str, campaign: int, **options
) -> DataFrame:
    """Compare summary tables ``new`` and ``old``; create ``target_db.validation_report_<campaign>`` if absent.

    Either summary must have one row per segment: a summary appended by a rerun
    is an error.  An existing report table is left unchanged.  Returns the report rows.
    """
    for name in (new, old):
        repeated = spark.table(name).groupBy("gains_segment_code").count().where("count > 1").first()
        if repeated:
            raise ValueError(f"{name} holds {repeated['count']} rows for segment {repeated[0]}; keep one summary run")
    report = drift_report(spark.table(new), spark.table(old), **options)
    create_if_absent(report, f"{target_db}.validation_report_{campaign}")
    return report


# Jobs over a source folder or database, with the parameters of a routine run.

def segment_summary_job(spark: SparkSession, source: str, campaign: int = 201711) -> DataFrame:
    """Segment summary of one campaign with exact medians."""
    t = ValidationTables.load(spark, source)
    return segment_summary(t.fact, t.segments, t.extract, campaign)


def segment_summary_approx_job(spark: SparkSession, source: str, campaign: int = 201711) -> DataFrame:
    """Segment summary of one campaign with approximate medians."""
    t = ValidationTables.load(spark, source)
    return segment_summary(t.fact, t.segments, t.extract, campaign, exact=False)


def product_summary_job(spark: SparkSession, source: str, campaign: int = 201711) -> DataFrame:
    """Segment summary of one campaign, split by product."""
    t = ValidationTables.load(spark, source)
    return product_summary(t.fact, t.segments, t.extract, load_table(spark, source, "product_keys"), campaign)


def _two_summaries(spark: SparkSession, source: str, new: int, old: int) -> tuple[DataFrame, DataFrame]:
    t = ValidationTables.load(spark, source)
    return split_campaigns(segment_summaries(t.fact, t.segments, t.extract, [new, old]), new, old)


def split_campaigns(summaries: DataFrame, new: int, old: int) -> tuple[DataFrame, DataFrame]:
    """The ``new`` and ``old`` campaign rows of a multi-campaign summary, computed once."""
    both = materialize(summaries)
    camp = F.col("campaign_group")
    return both.where(camp == F.lit(new)), both.where(camp == F.lit(old))


def drift_report_job(spark: SparkSession, source: str, new: int = 201711, old: int = 201710) -> DataFrame:
    """Drift report between two campaigns, rises only."""
    return drift_report(*_two_summaries(spark, source, new, old))


def drift_report_two_sided_job(spark: SparkSession, source: str, new: int = 201711, old: int = 201710) -> DataFrame:
    """Drift report flagging rises and falls."""
    return drift_report(*_two_summaries(spark, source, new, old), two_sided=True)


def drift_report_all_segments_job(spark: SparkSession, source: str, new: int = 201711, old: int = 201710) -> DataFrame:
    """Drift report keeping segments found in one campaign only."""
    return drift_report(*_two_summaries(spark, source, new, old), how="full")


def fact_rerun_check(fact: DataFrame) -> DataFrame:
    """Rows per score model key, distinct rows, and the surplus a repeated append leaves.

    Rows are compared over every column, NULLs equal.  A run appended twice
    shows ``n_surplus`` equal to ``n_distinct`` when its rows were otherwise
    distinct.
    """
    distinct = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy("score_model_skey").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    ).withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct"))


def fact_rerun_check_job(spark: SparkSession, source: str) -> DataFrame:
    """Scoring runs appended more than once to the fact table."""
    return fact_rerun_check(load_table(spark, source, "score_fact"))


def profit_band_balance(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Contacts, share of the run and mean net profit per scoring run and profit band.

    A run is a score model key, which also gives its campaign.  Bands of one run
    should hold about a twentieth of its contacts each; shifted cut points show up
    as uneven shares.  Rows without a band form their own group.
    """
    camp = models.select("score_model_skey", "campaign_group").distinct()
    rows = fact.select("score_model_skey", "pentile_number", "present_value_future_profit").join(
        bounded_broadcast(camp, SEGMENT_ROWS), "score_model_skey", "inner"
    )
    bands = rows.groupBy("campaign_group", "score_model_skey", "pentile_number").agg(
        F.count(F.lit(1)).alias("n_contacts"), F.avg("present_value_future_profit").alias("avg_pvfp")
    )
    total = F.sum("n_contacts").over(Window.partitionBy("score_model_skey"))
    return bands.select(
        F.col("campaign_group").cast("int").alias("campaign_group"), "score_model_skey", "pentile_number", "n_contacts",
        (F.col("n_contacts") / total).alias("share"), "avg_pvfp",
    )


def profit_band_balance_job(spark: SparkSession, source: str) -> DataFrame:
    """Band balance of every scoring run in the stored facts."""
    return profit_band_balance(load_table(spark, source, "score_fact"), load_table(spark, source, "score_models"))
