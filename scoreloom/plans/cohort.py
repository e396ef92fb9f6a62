"""The longitudinal imaging cohort: up to five visits per subject, stored one wide row per subject.

The jobs reshape the cohort to one row per subject visit (pairing every
measure with the same visit's age by column name), build the analysis table of
one imaging measure with centred age and amyloid change, describe it, and fit
mixed models with a correlated random intercept and age slope per subject.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.distributions import normal_quantile_column
from scoreloom.operators import describe, mixed
from scoreloom.operators.execution import materialize
from scoreloom.operators.panel import center, lag_difference
from scoreloom.operators.ranking import global_ranks
from scoreloom.operators.reshape import melt_visits
from scoreloom.operators.smooth import smooth_curve
from scoreloom.sources.tables import load_table

VISITS = [1, 2, 3, 4, 5]
MEASURES = ["fa_fx", "fa_cgh_r", "md_cgh_l", "md_fx"]
#: Visits at which each measure was taken.
MEASURE_VISITS = {"fa_fx": VISITS, "fa_cgh_r": VISITS, "md_cgh_l": VISITS, "md_fx": VISITS[:4]}
COVARIATES = [
    "sex", "apoe4pos", "familyhistory", "totalyearseducation", "readstn",
    "v1_petage_at_appointment", "v1_pib_8roi", "v2_petage_at_appointment", "v2_pib_8roi",
]


def load_cohort(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "cohort_subjects")


def visits_long(cohort: DataFrame) -> DataFrame:
    """One row per subject row and visit 1-5: that visit's age and measures (NULLs kept)."""
    visits = {
        k: {"mri_age": f"v{k}_mriage_at_appointment", **{m: (f"v{k}_{m}" if k in MEASURE_VISITS[m] else None) for m in MEASURES}}
        for k in VISITS
    }
    return melt_visits(cohort, ["reggieid"], visits)


def visit_table(cohort: DataFrame, measure: str = "fa_fx") -> DataFrame:
    """Analysis table of one measure: a row per subject visit where it and every covariate are present.

    ``time`` names the source column (``v<k>_<measure>``), ``age`` is the same
    visit's age, centred on the mean over the remaining rows, and
    ``amyloid_diff`` is the change between the two amyloid scans.
    """
    visits = MEASURE_VISITS[measure]
    structs = [
        F.struct(
            F.lit(f"v{k}_{measure}").alias("time"),
            F.col(f"v{k}_{measure}").cast("double").alias(measure),
            F.col(f"v{k}_mriage_at_appointment").cast("double").alias("age"),
        )
        for k in visits
    ]
    rows = cohort.select(
        F.col("reggieid").cast("string").alias("reggieid"), *COVARIATES, F.inline(F.array(*structs))
    ).dropna(subset=["reggieid", *COVARIATES, measure, "age"])
    rows = rows.withColumn("amyloid_diff", F.col("v2_pib_8roi") - F.col("v1_pib_8roi"))
    rows = center(materialize(rows), ["age"])
    return rows.select("reggieid", *COVARIATES, "time", measure, "age", "amyloid_diff")


def dropout_check(cohort: DataFrame) -> DataFrame:
    """Did subjects who never came back after a visit already differ at it?  One row per measure and visit 1-4.

    ``std_diff`` is the difference of the means, left minus stayed, in standard deviations.  A
    missed visit in between is no drop-out.
    """
    columns = {k: {m: f"v{k}_{m}" for m in ["mriage_at_appointment", *MEASURES] if k in MEASURE_VISITS.get(m, VISITS)} for k in VISITS}
    attended = F.array(*[F.when(F.coalesce(*columns[k].values()).isNotNull(), F.lit(k)).otherwise(F.lit(0)) for k in VISITS])
    values = [F.struct(F.lit(m).alias("measure"), F.lit(k).alias("visit"), F.col(c).cast("double").alias("x")) for k in VISITS[:-1] for m, c in columns[k].items()]
    rows = cohort.dropDuplicates(["reggieid"]).select(F.array_max(attended).alias("_last"), F.inline(F.array(*values)))
    left, stayed = (F.when(F.col("_last") == F.col("visit"), F.col("x")), F.when(F.col("_last") > F.col("visit"), F.col("x")))
    sums = rows.groupBy("measure", "visit").agg(
        F.count(stayed).alias("n_stayed"), F.count(left).alias("n_left"), F.avg(stayed).alias("mean_stayed"), F.avg(left).alias("mean_left"),
        F.sqrt((F.var_samp(stayed) + F.var_samp(left)) / 2).alias("_spread"))
    return sums.withColumn("std_diff", F.try_divide(F.col("mean_left") - F.col("mean_stayed"), "_spread")).drop("_spread")


def visit_number(time: Column) -> Column:
    """The visit ``k`` of a ``v<k>_<measure>`` column name."""
    return F.regexp_extract(time, r"^v(\d+)_", 1).cast("int")


def visit_change(table: DataFrame, measure: str = "fa_fx") -> DataFrame:
    """Change in the measure since the subject's previous row (by visit, ties by value)."""
    rows = table.select("reggieid", visit_number(F.col("time")).alias("visit"), measure)
    return lag_difference(rows, ["reggieid"], ["visit", measure], measure)


# Mixed models ----------------------------------------------------------------

def _fixed(names: list[str]) -> dict[str, Column]:
    cols = {
        "intercept": F.lit(1.0),
        "totalyearseducation": F.col("totalyearseducation"),
        "age": F.col("age"),
        "amyloid_diff": F.col("amyloid_diff"),
        "age_x_amyloid_diff": F.col("age") * F.col("amyloid_diff"),
        "age_x_totalyearseducation": F.col("age") * F.col("totalyearseducation"),
        "familyhistory_1": F.when(F.col("familyhistory").isin(0, 1), (F.col("familyhistory") == 1).cast("double")),
        "age_x_familyhistory_1": F.col("age") * F.when(F.col("familyhistory").isin(0, 1), (F.col("familyhistory") == 1).cast("double")),
    }
    return {n: cols[n] for n in names}


ANISOTROPY_TERMS = ["intercept", "totalyearseducation", "age"]
DIFFUSIVITY_TERMS = ["intercept", "amyloid_diff", "age", "age_x_amyloid_diff"]


def slope_model(table: DataFrame, measure: str, terms: list[str], reml: bool) -> mixed.MixedFit:
    """Mixed model of ``measure`` on ``terms`` with a random intercept and age slope per subject.

    Fixed columns that are zero on every row are left out.
    """
    gm = mixed.group_moments(table, ["reggieid"], measure, _fixed(terms), ["intercept", "age"])
    zero = [t for i, t in enumerate(terms) if gm.cc[i, i] == 0 and t not in ("intercept", "age")]
    if zero:
        gm.table.unpersist()
        gm = mixed.group_moments(table, ["reggieid"], measure, _fixed([t for t in terms if t not in zero]), ["intercept", "age"])
    return mixed.fit_mixed(gm, reml=reml)


def _summary_frame(spark: SparkSession, fit: mixed.MixedFit) -> DataFrame:
    rows = fit.summary_rows() + [(t, v, None, None, None) for t, v in fit.information_rows()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_z double")


def anisotropy_fit(spark: SparkSession, source: str) -> tuple[DataFrame, mixed.MixedFit]:
    table = materialize(visit_table(load_cohort(spark, source), "fa_fx"))
    return table, slope_model(table, "fa_fx", ANISOTROPY_TERMS, reml=False)


def diffusivity_fit(spark: SparkSession, source: str) -> tuple[DataFrame, mixed.MixedFit]:
    table = materialize(visit_table(load_cohort(spark, source), "md_cgh_l"))
    return table, slope_model(table, "md_cgh_l", DIFFUSIVITY_TERMS, reml=True)


def fitted_with_effects(table: DataFrame, fit: mixed.MixedFit, measure: str) -> DataFrame:
    """Rows of the fit with fitted values including the subject's random effects."""
    effects = mixed.random_effects(fit)
    fixed = _fixed(fit.moments.fixed)
    pop = F.lit(0.0)
    for name, beta in zip(fit.moments.fixed, fit.beta):
        pop = pop + F.lit(float(beta)) * fixed[name]
    rows = table.dropna(subset=[measure]).join(effects, "reggieid", "inner")
    fitted = pop + F.col("b_intercept") + F.col("b_age") * F.col("age")
    return rows.withColumn("fitted", fitted).withColumn("residual", F.col(measure) - F.col("fitted"))


# Jobs ------------------------------------------------------------------------

def visits_long_job(spark: SparkSession, source: str) -> DataFrame:
    """The cohort reshaped to one row per subject and visit."""
    return visits_long(load_cohort(spark, source))


def visit_table_job(spark: SparkSession, source: str, measure: str = "fa_fx") -> DataFrame:
    """Analysis table of one imaging measure."""
    return visit_table(load_cohort(spark, source), measure)


def subject_list_job(spark: SparkSession, source: str) -> DataFrame:
    """Subjects with at least one complete visit in the anisotropy table."""
    return visit_table(load_cohort(spark, source), "fa_fx").select("reggieid").distinct()


def visit_change_job(spark: SparkSession, source: str) -> DataFrame:
    """Change in anisotropy since the subject's previous visit."""
    return visit_change(visit_table(load_cohort(spark, source), "fa_fx"), "fa_fx")


def md_fx_correlation_job(spark: SparkSession, source: str) -> DataFrame:
    """Pairwise-complete correlations of mean diffusivity between visits 1-4."""
    return describe.correlation_matrix(load_cohort(spark, source), [f"v{k}_md_fx" for k in range(1, 5)], pairwise=True)


def subject_trends_job(spark: SparkSession, source: str, measure: str = "fa_fx") -> DataFrame:
    """Least-squares line of the measure on centred age, per subject."""
    return describe.group_trends(visit_table(load_cohort(spark, source), measure), ["reggieid"], "age", measure)


def visit_box_job(spark: SparkSession, source: str) -> DataFrame:
    """Box-plot statistics of anisotropy by visit, carrier status and family history."""
    cohort = load_cohort(spark, source)
    rows = cohort.select(
        "apoe4pos", "familyhistory",
        F.inline(F.array(*[F.struct(F.lit(f"v{k}_fa_fx").alias("time"), F.col(f"v{k}_fa_fx").alias("value")) for k in VISITS])),
    ).where(F.col("value").isNotNull())
    return describe.box_summary(rows, ["time", "apoe4pos", "familyhistory"], "value")


def age_smooth_job(spark: SparkSession, source: str) -> DataFrame:
    """Loess curve of anisotropy against centred age per visit, 80 points."""
    table = visit_table(load_cohort(spark, source), "fa_fx")
    return smooth_curve(table, ["time"], "age", "fa_fx", span=0.75, points=80).select("time", "point", "age", "fitted")


def random_slope_ml_job(spark: SparkSession, source: str) -> DataFrame:
    """ML mixed model of anisotropy on education and centred age, random intercept and slope."""
    _, fit = anisotropy_fit(spark, source)
    return _summary_frame(spark, fit)


def random_slope_reml_job(spark: SparkSession, source: str) -> DataFrame:
    """REML mixed model of diffusivity on amyloid change, centred age and their product."""
    _, fit = diffusivity_fit(spark, source)
    return _summary_frame(spark, fit)


ANOVA_SCHEMA = (
    "model string, n_params bigint, aic double, bic double, loglik double, deviance double, "
    "chisq double, chi_df bigint, p_value double"
)


def nested_ml_fits(table: DataFrame, measure: str, small: list[str], extra: list[str]) -> tuple[mixed.MixedFit, mixed.MixedFit]:
    """ML fits of a model and of the model with ``extra`` columns, on the same rows.

    The per-subject moments are aggregated once for the larger model; the
    smaller model's are a selection of them.  Extra columns that are zero on
    every row are left out.  The two fits run side by side.
    """
    gm = mixed.group_moments(table, ["reggieid"], measure, _fixed(small + extra), ["intercept", "age"])
    kept = [t for i, t in enumerate(small + extra) if t in small or gm.cc[i, i] != 0]
    large_gm = gm if len(kept) == len(small + extra) else mixed.subset_moments(gm, kept)
    small_gm = mixed.subset_moments(gm, small)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = list(pool.map(lambda g: mixed.fit_mixed(g, reml=False), (small_gm, large_gm)))
    return fits[0], fits[1]


def anisotropy_anova_job(spark: SparkSession, source: str) -> DataFrame:
    """Does education change the age slope of anisotropy?  Likelihood-ratio test of nested ML fits."""
    table = materialize(visit_table(load_cohort(spark, source), "fa_fx"))
    small, large = nested_ml_fits(table, "fa_fx", ANISOTROPY_TERMS, ["age_x_totalyearseducation"])
    return spark.createDataFrame(mixed.compare_fits(small, large), ANOVA_SCHEMA)


def family_history_anova_job(spark: SparkSession, source: str) -> DataFrame:
    """Does family history shift diffusivity level and slope beyond amyloid change?  ML likelihood-ratio test."""
    table = materialize(visit_table(load_cohort(spark, source), "md_cgh_l"))
    small, large = nested_ml_fits(table, "md_cgh_l", DIFFUSIVITY_TERMS, ["familyhistory_1", "age_x_familyhistory_1"])
    return spark.createDataFrame(mixed.compare_fits(small, large), ANOVA_SCHEMA)


def random_effects_job(spark: SparkSession, source: str) -> DataFrame:
    """Each subject's departure from the population intercept and age slope (diffusivity model)."""
    _, fit = diffusivity_fit(spark, source)
    return mixed.random_effects(fit).select("reggieid", "b_intercept", "b_age")


def trajectory_job(spark: SparkSession, source: str) -> DataFrame:
    """Population and subject predictions of diffusivity at the youngest and oldest centred age."""
    table, fit = diffusivity_fit(spark, source)
    ages = table.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    subjects = table.groupBy("reggieid").agg(F.avg("amyloid_diff").alias("amyloid_diff"))
    effects = mixed.random_effects(fit)
    b = dict(zip(fit.moments.fixed, (float(x) for x in fit.beta)))
    pts = subjects.join(effects, "reggieid", "inner").select(
        "reggieid", "amyloid_diff", "b_intercept", "b_age",
        F.inline(F.array(
            F.struct(F.lit(1).alias("point"), F.lit(float(ages["lo"])).alias("age")),
            F.struct(F.lit(2).alias("point"), F.lit(float(ages["hi"])).alias("age")),
        )),
    )
    a, d = F.col("age"), F.col("amyloid_diff")
    pop = (F.lit(b.get("intercept", 0.0)) + F.lit(b.get("amyloid_diff", 0.0)) * d + F.lit(b.get("age", 0.0)) * a
           + F.lit(b.get("age_x_amyloid_diff", 0.0)) * a * d)
    return pts.select(
        "reggieid", "point", "age", "amyloid_diff", pop.alias("population_fit"),
        (pop + F.col("b_intercept") + F.col("b_age") * a).alias("subject_fit"),
    )


def mixed_residuals_job(spark: SparkSession, source: str) -> DataFrame:
    """Fitted values and residuals of the ML anisotropy model, per visit row."""
    table, fit = anisotropy_fit(spark, source)
    rows = fitted_with_effects(table, fit, "fa_fx")
    return rows.select(
        "reggieid", "time", "fa_fx", "fitted", "residual", (F.col("residual") / F.lit(fit.sigma)).alias("scaled_residual")
    )


def residual_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Normal quantile plot positions of the ML anisotropy model's residuals."""
    table, fit = anisotropy_fit(spark, source)
    res = fitted_with_effects(table, fit, "fa_fx")
    ranks = global_ranks(res, "residual")
    n = F.col("n").cast("double")
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = (F.col("rank").cast("double") - a) / (n + 1 - 2 * a)
    return ranks.select("rank", F.col("value").alias("residual"), normal_quantile_column(p).alias("theoretical"))


def dropout_check_job(spark: SparkSession, source: str) -> DataFrame:
    """Differences between subjects who left the cohort and those who stayed."""
    return dropout_check(load_cohort(spark, source))
