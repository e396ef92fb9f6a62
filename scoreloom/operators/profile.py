"""Profiles of many metrics per group: non-NULL count, mean and median, and their long stacking.

``profile`` takes one or more sources, each a DataFrame with its own metrics
and optional integer row weight, and returns one wide row per group.  One
aggregation per source gives counts, means and, from a sketch, two values close
around each median; only the rows between them are then ranked, for all metrics
together.  Weighted sources hold few distinct values, and sources of up to
``direct_rows`` rows cost less to exchange than to read again: their values are
counted and ranked directly.  A median is taken of
``trunc(x * scale)`` and divided back by ``scale`` (fixed-point medians);
``scale=None`` uses the raw value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.execution import materialize
from scoreloom.operators.quantiles import FAR, approx_grouped_quantiles, grouped_quantiles, median_bracket, near_medians


#: Sources up to this size have their medians ranked without brackets.
DIRECT_ROWS = 10_000_000


@dataclass(frozen=True)
class Metric:
    """One profiled metric: report label, column suffix, source column and median scale."""

    label: str
    suffix: str
    column: str
    scale: int | None


@dataclass(frozen=True)
class Source:
    """Rows to profile, the metrics they carry, an optional weight column and columns carried per group."""

    rows: DataFrame
    metrics: Sequence[Metric]
    weight: str | None = None
    carry: Mapping[str, Column] | None = None


def truncated(column: str, scale: int | None) -> Column:
    """``trunc(x * scale)`` as a long (NaN counts as missing); the raw value when ``scale`` is None."""
    x = F.col(column)
    if scale is None:
        return x.cast("double")
    scaled = x if scale == 1 else x * F.lit(float(scale))
    return F.when(F.isnan(x), F.lit(None)).otherwise(scaled).cast("long")


def _counts_means(src: Source, by: list[str], brackets: bool = False) -> DataFrame:
    w = F.col(src.weight).cast("long") if src.weight else None
    aggs = [c.alias(name) for name, c in (src.carry or {}).items()]
    for m in src.metrics:
        x = F.col(m.column)
        if w is None:
            aggs += [F.count(x).alias(f"n_{m.suffix}"), F.avg(x).alias(f"avg_{m.suffix}")]
        else:
            n = F.sum(F.when(x.isNotNull(), w).otherwise(0)).cast("long")
            aggs += [n.alias(f"n_{m.suffix}"), F.try_divide(F.sum(x * w), n.cast("double")).alias(f"avg_{m.suffix}")]
    if brackets:
        aggs += [median_bracket(truncated(m.column, m.scale)).alias(f"bracket_{m.suffix}") for m in src.metrics]
    return src.rows.groupBy(*by).agg(*aggs)


def _long(src: Source, by: list[str]) -> DataFrame:
    w = F.col(src.weight).cast("long") if src.weight else F.lit(1).cast("long")
    structs = [
        F.struct(F.lit(m.suffix).alias("metric"), truncated(m.column, m.scale).cast("double").alias("value"), w.alias("w"))
        for m in src.metrics
    ]
    return src.rows.select(*by, F.inline(F.array(*structs)))


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def profile(sources: Sequence[Source], by: list[str], exact: bool = True, accuracy: int = 10_000, direct_rows: int = DIRECT_ROWS,
            how: str = "inner") -> DataFrame:
    """Count, mean and median of every metric per group, one wide row per group.

    Columns: ``by``, each source's carried columns, then ``n_<suffix>``,
    ``avg_<suffix>`` and ``median_<suffix>`` per metric.  Groups missing from
    any source are dropped; ``how="left"`` keeps those of the first source.  With ``exact=False`` unweighted
    metrics use a mergeable sketch (rank error at most ``n / accuracy`` per
    group); weighted ones keep the bounded exact computation, which is within
    that error by definition and needs no expansion of the weights.
    Sources are read more than once, so pass persisted rows.
    """
    bracketed = [exact and not s.weight and s.rows.count() > direct_rows for s in sources]
    parts = [materialize(_counts_means(s, by, True)) if b else _counts_means(s, by) for s, b in zip(sources, bracketed)]
    keys = by + ["metric"]
    sketched = [] if exact else [_long(s, by) for s in sources if not s.weight]
    ranked = [_long(s, by) for s, b in zip(sources, bracketed) if s.weight or (exact and not b)] + [
        near_medians(s.rows, by, {m.suffix: truncated(m.column, m.scale) for m in s.metrics}, part) for s, part, b in zip(sources, parts, bracketed) if b]
    medians = []
    if ranked:
        found = grouped_quantiles(_union(ranked), keys, "value", [0.5], weight="w", names=["median"])
        outside = F.abs("median") >= FAR / 4  # cannot happen while the sketch keeps its error bound
        medians.append(found.withColumn("median", F.when(outside, F.raise_error(F.lit("a median lies outside its bracket"))).otherwise(F.col("median"))))
    if sketched:
        approx = approx_grouped_quantiles(_union(sketched), keys, "value", [0.5], names=["median"], accuracy=accuracy)
        medians.append(approx.select(*keys, "n", "median"))
    med = _union(medians)
    metrics = [m for s in sources for m in s.metrics]
    wide = med.groupBy(*by).agg(*[
        F.max(F.when(F.col("metric") == F.lit(m.suffix), F.col("median") / F.lit(float(m.scale or 1)))).alias(f"median_{m.suffix}")
        for m in metrics
    ])
    parts = [p.drop(*[f"bracket_{m.suffix}" for m in metrics]) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, by, how)
    return out.join(wide, by, "left")


def stack_metrics(df: DataFrame, keys: Sequence[Column], rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """One output row per input row and entry of ``rows`` (each a mapping of output name to value).

    All entries must have the same names and types.  Done with a single
    ``inline`` over one scan, the same rows a ``UNION ALL`` of projections gives.
    """
    structs = [F.struct(*[c.alias(name) for name, c in r.items()]) for r in rows]
    return df.select(*keys, F.inline(F.array(*structs)))
