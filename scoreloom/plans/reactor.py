"""The factorial reactor experiment: sand x water treatments measured over time.

Every site runs the same design: reactors with a sand and a water treatment,
biomass and respiration read every seven days, in two years.  The jobs here
load and check the readings, describe them (trajectories, trends, spreads,
correlations between time points, densities), and fit linear and mixed
models of growth with treatment-coded designs.

Readings are keyed by ``(site_id, year, reactor_number, time)``; reactor
numbers recur across years and sites, so a reactor is always identified with
its site (and year where the analysis needs it), never by row position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreloom.functions.distributions import normal_two_sided_column
from scoreloom.operators import describe, linear, mixed
from scoreloom.operators.execution import materialize
from scoreloom.operators.reshape import pivot_times
from scoreloom.sources.tables import load_table, read_with_schema

#: Factor levels; the first of each is the baseline of its dummies.
SAND_LEVELS = ["PZS", "GWS", "RWS"]
WATER_LEVELS = ["GW", "AGW", "ARW", "RW"]
YEAR_LEVELS = [2014, 2015]
#: Reading days of the design (42 only in the second year).
TIMES = [0, 7, 14, 21, 28, 35, 42]
COMMON_TIMES = TIMES[:6]

READINGS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("reactor_number", T.IntegerType()), T.StructField("time", T.IntegerType()),
    T.StructField("sand", T.StringType()), T.StructField("water", T.StringType()),
    T.StructField("biomass", T.DoubleType()), T.StructField("respiration", T.DoubleType()),
])
EXPERIMENT_KEY = ["site_id", "year", "reactor_number", "time"]


def load_readings(spark: SparkSession, source: str) -> DataFrame:
    """Reactor readings with lower snake case names and declared types, every row kept."""
    return read_with_schema(load_table(spark, source, "reactor_readings"), READINGS_SCHEMA)


def repeated_keys(readings: DataFrame) -> DataFrame:
    """Experiment keys held by more than one row, with the row count."""
    return readings.groupBy(*EXPERIMENT_KEY).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def unknown_levels(readings: DataFrame) -> DataFrame:
    """Rows whose sand or water is not one of the design's levels (exact, case-sensitive)."""
    ok = F.col("sand").isin(SAND_LEVELS) & F.col("water").isin(WATER_LEVELS)
    return readings.where(~F.coalesce(ok, F.lit(False)))


def write_readings(readings: DataFrame, name: str) -> None:
    """Write the typed readings as a Parquet table (replacing an earlier copy)."""
    readings.write.format("parquet").mode("overwrite").saveAsTable(name)


@dataclass(frozen=True)
class ReadingsCheck:
    """Typed readings with their two side reports."""

    readings: DataFrame
    repeated_keys: DataFrame
    unknown_levels: DataFrame


def check_readings(spark: SparkSession, source: str) -> ReadingsCheck:
    """Load the readings with the declared schema and build both reports from the same rows."""
    readings = load_readings(spark, source)
    return ReadingsCheck(readings, repeated_keys(readings), unknown_levels(readings))


def run_readings_load(spark: SparkSession, source: str, table: str) -> ReadingsCheck:
    """Load and check the readings, then write the typed rows to catalog ``table``.

    The returned rows do not depend on the reports; the reports are left as
    DataFrames for the caller to show or store.
    """
    checked = check_readings(spark, source)
    write_readings(checked.readings, table)
    return checked


# Design columns ----------------------------------------------------------------

def sand_columns() -> dict[str, Column]:
    return linear.dummy_columns("sand", SAND_LEVELS)


def water_columns() -> dict[str, Column]:
    return linear.dummy_columns("water", WATER_LEVELS)


def year_columns() -> dict[str, Column]:
    return linear.dummy_columns("year", YEAR_LEVELS)


def _times_time(cols: dict[str, Column]) -> dict[str, Column]:
    return {f"{k}_x_time": c * F.col("time").cast("double") for k, c in cols.items()}


def factorial_design() -> dict[str, Column]:
    """Intercept, sand and water dummies, their six products, and the year dummy (13 columns)."""
    d = {"intercept": F.lit(1.0)}
    d.update(sand_columns())
    d.update(water_columns())
    d.update(linear.interaction_columns(sand_columns(), water_columns()))
    d.update(year_columns())
    return d


def growth_design() -> dict[str, Column]:
    """Sand by water by time plus year: the 25 columns of the pooled growth model."""
    sw = linear.interaction_columns(sand_columns(), water_columns())
    d = {"intercept": F.lit(1.0)}
    d.update(sand_columns())
    d.update(water_columns())
    d["time"] = F.col("time").cast("double")
    d.update(year_columns())
    d.update(sw)
    d.update(_times_time(sand_columns()))
    d.update(_times_time(water_columns()))
    d.update(_times_time(sw))
    return d


def additive_growth_design() -> dict[str, Column]:
    """Separate sand and water time slopes plus year (13 columns)."""
    d = {"intercept": F.lit(1.0)}
    d.update(sand_columns())
    d.update(water_columns())
    d["time"] = F.col("time").cast("double")
    d.update(year_columns())
    d.update(_times_time(sand_columns()))
    d.update(_times_time(water_columns()))
    return d


def sand_time_design() -> dict[str, Column]:
    """Sand, time, year and sand-specific time slopes (7 columns; water unused)."""
    d = {"intercept": F.lit(1.0)}
    d.update(sand_columns())
    d["time"] = F.col("time").cast("double")
    d.update(year_columns())
    d.update(_times_time(sand_columns()))
    return d


def respiration_selected_design() -> dict[str, Column]:
    """Sand by water, time, year and sand-specific time slopes (16 columns)."""
    d = {"intercept": F.lit(1.0)}
    d.update(sand_columns())
    d.update(water_columns())
    d["time"] = F.col("time").cast("double")
    d.update(year_columns())
    d.update(linear.interaction_columns(sand_columns(), water_columns()))
    d.update(_times_time(sand_columns()))
    return d


#: Model terms of the growth design and the variables each involves, in listed order.
GROWTH_TERMS = {
    "sand": frozenset({"sand"}), "water": frozenset({"water"}), "time": frozenset({"time"}),
    "year": frozenset({"year"}), "sand:water": frozenset({"sand", "water"}),
    "sand:time": frozenset({"sand", "time"}), "water:time": frozenset({"water", "time"}),
    "sand:water:time": frozenset({"sand", "water", "time"}),
}


def growth_term_columns() -> dict[str, list[str]]:
    """Design columns of each model term of the growth design."""
    sw = list(linear.interaction_columns(sand_columns(), water_columns()).keys())
    return {
        "sand": list(sand_columns()), "water": list(water_columns()), "time": ["time"],
        "year": list(year_columns()), "sand:water": sw,
        "sand:time": [f"{c}_x_time" for c in sand_columns()],
        "water:time": [f"{c}_x_time" for c in water_columns()],
        "sand:water:time": [f"{c}_x_time" for c in sw],
    }


# Descriptive jobs -------------------------------------------------------------

def readings_job(spark: SparkSession, source: str) -> DataFrame:
    """Typed readings, every row unchanged."""
    return load_readings(spark, source)


def mean_profile_job(spark: SparkSession, source: str) -> DataFrame:
    """Mean biomass and respiration per year, sand, water and time."""
    r = load_readings(spark, source)
    return describe.mean_profile(r, ["year", "sand", "water", "time"], ["biomass", "respiration"])


def treatment_trends_job(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares line of each response on time per sand and water treatment."""
    r = load_readings(spark, source)
    long = r.select(
        "sand", "water", "time",
        F.inline(F.array(
            F.struct(F.lit("biomass").alias("response"), F.col("biomass").alias("y")),
            F.struct(F.lit("respiration").alias("response"), F.col("respiration").alias("y")),
        )),
    )
    return describe.group_trends(long, ["response", "sand", "water"], "time", "y")


def time_pivot(readings: DataFrame) -> DataFrame:
    """One row per site, year and reactor with biomass and respiration at every design time."""
    return pivot_times(
        readings, ["site_id", "year", "reactor_number"], "time",
        {"biomass": "biomass", "respiration": "resp"}, TIMES, carry={"sand": "sand", "water": "water"},
    ).select(
        "site_id", "year", "reactor_number", "sand", "water",
        *[f"biomass_t{t}" for t in TIMES], *[f"resp_t{t}" for t in TIMES],
    )


def time_pivot_job(spark: SparkSession, source: str) -> DataFrame:
    return time_pivot(load_readings(spark, source))


def respiration_time_correlation_job(spark: SparkSession, source: str) -> DataFrame:
    """Correlations of respiration between the six common days, over reactors complete on all six."""
    wide = time_pivot(load_readings(spark, source))
    return describe.correlation_matrix(wide, [f"resp_t{t}" for t in COMMON_TIMES], pairwise=False)


def biomass_time_correlation_job(spark: SparkSession, source: str) -> DataFrame:
    """Pairwise-complete correlations of biomass between the six common days."""
    wide = time_pivot(load_readings(spark, source))
    return describe.correlation_matrix(wide, [f"biomass_t{t}" for t in COMMON_TIMES], pairwise=True)


def treatment_sd_job(spark: SparkSession, source: str) -> DataFrame:
    """Sample standard deviation of respiration per sand, water and year cell."""
    return describe.group_stddev(load_readings(spark, source), ["sand", "water", "year"], "respiration")


def biomass_density_job(spark: SparkSession, source: str) -> DataFrame:
    """Kernel density of biomass per time point on a 512-point grid."""
    return describe.density_curve(load_readings(spark, source), ["time"], "biomass", points=512)


def design_matrix(readings: DataFrame) -> DataFrame:
    """Keys, responses and the 13 treatment-coded design columns, one row per reading."""
    design = factorial_design()
    order = ["intercept", "sand_gws", "sand_rws", "water_agw", "water_arw", "water_rw", "year_2015"]
    order += [k for k in design if k not in order]
    return readings.select(
        "site_id", "year", "reactor_number", "time", "biomass", "respiration",
        *[design[k].cast("double").alias(k) for k in order],
    )


def design_matrix_job(spark: SparkSession, source: str) -> DataFrame:
    return design_matrix(load_readings(spark, source))


def cell_counts_job(spark: SparkSession, source: str) -> DataFrame:
    """Sites, reactors, readings and complete biomass readings per year and sand by water cell.

    All twelve cells appear for every year present, empty ones with zero counts.
    """
    r = load_readings(spark, source).where(F.col("sand").isin(SAND_LEVELS) & F.col("water").isin(WATER_LEVELS))
    counts = r.groupBy("year", "sand", "water").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.count_distinct("site_id", "reactor_number").alias("n_reactors"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("biomass").alias("n_biomass"),
    )
    cells = F.array(*[F.struct(F.lit(sd).alias("sand"), F.lit(w).alias("water")) for sd in SAND_LEVELS for w in WATER_LEVELS])
    grid = load_readings(spark, source).select("year").distinct().select("year", F.inline(cells))
    out = grid.join(counts, ["year", "sand", "water"], "left")
    return out.select(
        "year", "sand", "water",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_sites", "n_reactors", "n_readings", "n_biomass"]],
    )


# Linear models ---------------------------------------------------------------

def fit_by_time(readings: DataFrame) -> DataFrame:
    """Per site, time and response: OLS on the 13 factorial columns with Wald tests."""
    design = factorial_design()
    order = ["intercept", "sand_gws", "sand_rws", "water_agw", "water_arw", "water_rw"]
    order += list(linear.interaction_columns(sand_columns(), water_columns())) + ["year_2015"]
    design = {k: design[k] for k in order}
    long = readings.select(
        "site_id", "time", "sand", "water", "year",
        F.inline(F.array(
            F.struct(F.lit("biomass").alias("response"), F.col("biomass").alias("y")),
            F.struct(F.lit("respiration").alias("response"), F.col("respiration").alias("y")),
        )),
    )
    return linear.fit_linear_by_cells(long, design, "y", ["site_id", "time", "response"], ["sand", "water", "year"])


def fit_by_time_job(spark: SparkSession, source: str) -> DataFrame:
    return fit_by_time(load_readings(spark, source))


def combined_effects(fits: DataFrame) -> DataFrame:
    """One estimate per effect over all sites (random effects, moment estimator), and how far the sites disagree.

    ``fits`` holds each site's ``estimate`` and ``std_error`` per time, response and term; rows
    without a positive error take no part.  ``tau2`` is the variance between sites, ``i2`` its share
    of all variation, and ``n_opposite`` counts sites whose effect has the other sign.
    """
    effect = ["time", "response", "term"]
    sites = fits.where("estimate is not null and std_error > 0").select(*effect, F.col("estimate").alias("y"), (1 / F.col("std_error") ** 2).alias("w"))
    sites = materialize(sites)
    fixed = sites.groupBy(*effect).agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("w").alias("_w"), F.sum(F.col("w") ** 2).alias("_w2"), (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("_mean"))
    spread = sites.join(F.broadcast(fixed), effect).groupBy(*effect, "n_sites", "_w", "_w2").agg(F.sum(F.col("w") * (F.col("y") - F.col("_mean")) ** 2).alias("_q"))
    alone, q = F.col("n_sites") == 1, F.col("q")
    excess = F.greatest(F.lit(0.0), q - (F.col("n_sites") - 1))
    spread = spread.withColumn("q", F.when(alone, 0.0).otherwise(F.col("_q"))).select(
        *effect, "n_sites", "q", F.when(alone, 0.0).otherwise(F.try_divide(excess, F.col("_w") - F.col("_w2") / F.col("_w"))).alias("tau2"),
        F.coalesce(F.try_divide(excess, q), F.lit(0.0)).alias("i2"))
    u = 1 / (1 / F.col("w") + F.col("tau2"))
    pooled = sites.join(F.broadcast(spread), effect).groupBy(*effect, "n_sites", "q", "tau2", "i2").agg(
        (F.sum(u * F.col("y")) / F.sum(u)).alias("estimate"), (1 / F.sqrt(F.sum(u))).alias("std_error"),
        F.count_if(F.col("y") > 0).alias("_up"), F.count_if(F.col("y") < 0).alias("_down"))
    opposite = F.when(F.col("estimate") > 0, F.col("_down")).when(F.col("estimate") < 0, F.col("_up")).otherwise(F.lit(0))
    return pooled.select(
        *effect, "n_sites", "estimate", "std_error", normal_two_sided_column(F.col("estimate") / F.col("std_error")).alias("p_z"), "q", "tau2", "i2", opposite.alias("n_opposite"))


def combined_effects_job(spark: SparkSession, source: str) -> DataFrame:
    """Treatment effects of all sites combined, per reading day and response."""
    return combined_effects(fit_by_time(load_readings(spark, source)))


#: Raw columns every reactor design column is built from.
DESIGN_VARIABLES = ["sand", "water", "year", "time"]


def _fit_table(spark: SparkSession, readings: DataFrame, design: dict[str, Column], y: str) -> DataFrame:
    return linear.coefficient_table(spark, linear.fit_linear(readings, design, y, DESIGN_VARIABLES))


def growth_model_fit_job(spark: SparkSession, source: str) -> DataFrame:
    """Pooled biomass model on sand by water by time plus year."""
    return _fit_table(spark, load_readings(spark, source), growth_design(), "biomass")


def additive_growth_fit_job(spark: SparkSession, source: str) -> DataFrame:
    """Pooled biomass model with separate sand and water time slopes."""
    return _fit_table(spark, load_readings(spark, source), additive_growth_design(), "biomass")


def biomass_sand_time_fit_job(spark: SparkSession, source: str) -> DataFrame:
    """Reduced biomass model on sand, time, year and sand time slopes."""
    return _fit_table(spark, load_readings(spark, source), sand_time_design(), "biomass")


def respiration_selected_fit_job(spark: SparkSession, source: str) -> DataFrame:
    """Selected respiration model: sand by water, time, year, sand time slopes."""
    return _fit_table(spark, load_readings(spark, source), respiration_selected_design(), "respiration")


ANOVA_SCHEMA = "model string, residual_df bigint, rss double, df bigint, sum_sq double, f_value double, p_value double"


def growth_model_anova_job(spark: SparkSession, source: str) -> DataFrame:
    """F test of the interaction growth model against the additive one, from one aggregate."""
    design = growth_design()
    terms = list(design.keys())
    n, m = linear.design_moments(load_readings(spark, source), design, "biomass", DESIGN_VARIABLES)
    full = linear.fit_from_moments(terms, n, m)
    additive = [terms.index(c) for c in additive_growth_design()]
    small = linear.fit_from_moments(terms, n, m, additive)
    return spark.createDataFrame(linear.compare_nested(small, full), ANOVA_SCHEMA)


def growth_term_selection_job(spark: SparkSession, source: str) -> DataFrame:
    """Backward AIC elimination of growth-model terms for respiration."""
    design = growth_design()
    terms = list(design.keys())
    n, m = linear.design_moments(load_readings(spark, source), design, "respiration", DESIGN_VARIABLES)
    path = linear.backward_selection(terms, n, m, growth_term_columns(), GROWTH_TERMS)
    return spark.createDataFrame(path, "step int, dropped string, terms string, rank bigint, rss double, aic double")


def growth_fit_residuals_job(spark: SparkSession, source: str) -> DataFrame:
    """Fitted values and residuals of the pooled biomass growth model, per reading used."""
    readings = load_readings(spark, source)
    design = growth_design()
    fit = linear.fit_linear(readings, design, "biomass", DESIGN_VARIABLES)
    complete = F.col("biomass").isNotNull()
    for c in design.values():
        complete = complete & c.isNotNull()
    used = readings.where(complete)
    fitted = linear.fitted_values(used, design, fit)
    sigma = fit.sigma
    scaled = (F.col("residual") / F.lit(sigma)) if sigma else F.lit(None).cast("double")
    return used.select(
        "site_id", "year", "reactor_number", "time", "biomass", fitted.alias("fitted")
    ).withColumn("residual", F.col("biomass") - F.col("fitted")).withColumn("scaled_residual", scaled)


# Mixed model -----------------------------------------------------------------

def random_intercept_job(spark: SparkSession, source: str) -> DataFrame:
    """REML fit of day-zero biomass on the factorial design with a random intercept per site and reactor.

    Aliased design columns (empty treatment cells) are found by a sweep of the
    pooled cross-products, which come from per-cell statistics, and left out
    of the mixed model; the per-reactor aggregation then carries only the
    random-effect moments.
    """
    readings = load_readings(spark, source).where(F.col("time") == 0)
    design = factorial_design()
    order = ["intercept", "sand_gws", "sand_rws", "water_agw", "water_arw", "water_rw"]
    order += list(linear.interaction_columns(sand_columns(), water_columns())) + ["year_2015"]
    design = {k: design[k] for k in order}
    n, m = linear.design_moments(readings, design, "biomass", DESIGN_VARIABLES)
    _, kept, _ = linear.sweep(m, range(len(order)))
    kept = sorted(kept)
    idx = kept + [len(order)]
    gm = mixed.group_moments(
        readings, ["site_id", "reactor_number"], "biomass", {order[i]: design[order[i]] for i in kept}, ["intercept"],
        totals=(n, m[np.ix_(idx, idx)]),
    )
    fit = mixed.fit_mixed(gm, reml=True)
    rows = [(t, e, s, tv) for t, e, s, tv, _ in fit.summary_rows()]
    rows = [("group_sd" if r[0] == "sd_intercept" else r[0],) + tuple(r[1:]) for r in rows]
    rows += [(t, v, None, None) for t, v in fit.information_rows()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double")


def repeated_keys_job(spark: SparkSession, source: str) -> DataFrame:
    """Experiment keys (site, year, reactor, day) held by more than one reading, with the row count."""
    return repeated_keys(load_readings(spark, source))


def unknown_levels_job(spark: SparkSession, source: str) -> DataFrame:
    """Readings whose sand or water is not one of the design's levels."""
    return unknown_levels(load_readings(spark, source))
