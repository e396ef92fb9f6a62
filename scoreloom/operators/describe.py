"""Descriptive statistics returned as tables: spreads, trends, correlations, box plots, curves.

These are the numbers behind exploratory plots, computed where the data
lives.  Group-wise statistics are single aggregations; box-plot quartiles use
the bounded exact quantile operator; density and smooth curves sum each row's
contributions to a fixed grid inside its own task (vectorized with NumPy on
Arrow batches) and add the partial sums up with a small aggregation, so no
pair of rows is ever materialized.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreloom.operators.execution import bounded_broadcast, join_on_keys
from scoreloom.operators.quantiles import grouped_quantiles


def group_stddev(df: DataFrame, by: list[str], column: str) -> DataFrame:
    """Non-NULL count and sample standard deviation (divisor n - 1, NULL below 2 values) per group."""
    return df.groupBy(*by).agg(F.count(column).alias("n"), F.stddev_samp(column).alias("sd"))


def mean_profile(df: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """Count and mean of each value column per group (NULL mean when no values)."""
    aggs = []
    for v in values:
        aggs += [F.count(v).alias(f"n_{v}"), F.avg(v).alias(f"mean_{v}")]
    return df.groupBy(*by).agg(*aggs)


def group_trends(df: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group over rows where both are non-NULL.

    ``n`` counts those rows; slope and intercept are NULL when ``n < 2`` or
    ``x`` does not vary.
    """
    sxx = F.expr(f"regr_sxx({y}, {x})")
    ok = (F.expr(f"regr_count({y}, {x})") >= 2) & (sxx > 0)
    return df.groupBy(*by).agg(
        F.expr(f"regr_count({y}, {x})").cast("long").alias("n"),
        F.when(ok, F.expr(f"regr_slope({y}, {x})")).alias("slope"),
        F.when(ok, F.expr(f"regr_intercept({y}, {x})")).alias("intercept"),
    )


def correlation_matrix(df: DataFrame, columns: list[str], pairwise: bool = True) -> DataFrame:
    """Pearson correlations of every ordered pair of ``columns`` as ``(var_x, var_y, n, r)``.

    ``pairwise`` uses, for each pair, the rows where both values are present;
    otherwise only rows complete in every column are used.  ``r`` is NULL when
    fewer than two rows remain or a variable is constant on them.  All pairs
    come from one aggregation.
    """
    src = df if pairwise else df.dropna(subset=columns)
    exprs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            exprs += [
                F.expr(f"regr_count({a}, {b})").cast("long").alias(f"n_{i}_{j}"),
                F.expr(f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))").alias(f"r_{i}_{j}"),
            ]
    one = src.agg(*exprs)
    structs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            n, r = F.col(f"n_{lo}_{hi}"), F.col(f"r_{lo}_{hi}")
            r = F.when(n >= 2, F.when(F.isnan(r), None).otherwise(r))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            structs.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), n.alias("n"), r.cast("double").alias("r")))
    return one.select(F.inline(F.array(*structs)))


def box_summary(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Box-plot statistics per group: quartiles, IQR, whiskers within 1.5 IQR, outlier count.

    Quartiles are exact and linearly interpolated; whiskers are the most
    extreme values inside ``[q1 - 1.5 iqr, q3 + 1.5 iqr]``.
    """
    q = grouped_quantiles(df, by, value, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(
        *by, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi")
    )
    rows = join_on_keys(df.where(F.col(value).isNotNull()), bounded_broadcast(fences, 1_000_000), by)
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # No value lies between a fence and its whisker, so values outside the
    # whiskers are exactly the values outside the fences: one aggregation.
    whisk = rows.groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("n_outliers"),
    )
    out = join_on_keys(q, whisk, by)
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def _grid_sums_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(by_fields + [T.StructField("point", T.IntegerType()), T.StructField("partial", T.DoubleType())])


def density_curve(df: DataFrame, by: list[str], value: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on an equally spaced grid of ``points``.

    Groups need at least two non-NULL values.  Bandwidth (Silverman's rule of
    thumb): ``0.9 * lo * n^(-1/5)``, with ``lo = min(sd, IQR / 1.34)``, falling
    back to ``sd``, then ``|v|``, then 1 when zero.  The grid spans the
    group's minimum to maximum.  Returns ``by``, ``point`` (1-based), ``x``
    and ``density``.
    """
    v = F.col(value)
    q = grouped_quantiles(df, by, value, [0.25, 0.75], names=["q25", "q75"])
    stats = df.where(v.isNotNull()).groupBy(*by).agg(
        F.stddev_samp(v).alias("sd"), F.min(v).alias("lo_x"), F.max(v).alias("hi_x"),
        F.max(F.abs(v)).alias("abs_v"),
    )
    stats = join_on_keys(stats, q, by)
    iqr_lo = F.least(F.col("sd"), (F.col("q75") - F.col("q25")) / F.lit(1.34))
    lo = F.when(iqr_lo > 0, iqr_lo).when(F.col("sd") > 0, F.col("sd")).when(F.col("abs_v") > 0, F.col("abs_v")).otherwise(F.lit(1.0))
    params = stats.where(F.col("n") >= 2).select(
        *by, "n", "lo_x", "hi_x", (F.lit(0.9) * lo * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")
    )
    params = bounded_broadcast(params, 100_000)
    rows = df.where(v.isNotNull()).select(*by, v.cast("double").alias("_v"))
    rows = join_on_keys(rows, params, by)
    by_fields = [df.schema[c] for c in by]
    schema = _grid_sums_schema(by_fields)

    def partial_sums(batches):
        totals: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, g in (pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]):
                lo_x, hi_x, h = g["lo_x"].iloc[0], g["hi_x"].iloc[0], g["h"].iloc[0]
                grid = lo_x + np.arange(points) * (hi_x - lo_x) / (points - 1)
                vals = g["_v"].to_numpy()
                key = tuple(None if pd.isna(k) else k for k in (key if isinstance(key, tuple) else (key,)))
                total = totals.setdefault(key, np.zeros(points))
                for start in range(0, len(vals), 2048):
                    u = (grid[None, :] - vals[start:start + 2048, None]) / h
                    total += np.exp(-0.5 * u * u).sum(axis=0)
        # one grid per group leaves the task, however many batches it read
        for key, total in totals.items():
            out = {c: [k] * points for c, k in zip(by, key)}
            yield pd.DataFrame(out | {"point": np.arange(1, points + 1, dtype=np.int32), "partial": total})

    sums = rows.mapInPandas(partial_sums, schema).groupBy(*by, "point").agg(F.sum("partial").alias("s"))
    grid = join_on_keys(sums, params, by)
    x = F.col("lo_x") + (F.col("point") - 1).cast("double") * (F.col("hi_x") - F.col("lo_x")) / F.lit(float(points - 1))
    dens = F.col("s") / (F.col("n").cast("double") * F.col("h") * F.lit(float(np.sqrt(2 * np.pi))))
    return grid.select(*by, "point", x.alias("x"), dens.alias("density"))
