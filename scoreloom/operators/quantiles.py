"""Exact and approximate quantiles per group with bounded memory per task.

Spark's built-in ``percentile`` keeps a map of every distinct value of a group
in one aggregation buffer, so a hot group (one segment holding a third of all
rows) would land whole in one task.  ``grouped_quantiles`` computes the same
linearly interpolated quantiles (Hyndman and Fan definition 7: position
``1 + (n - 1) p`` in ascending order) without that risk:

1. Values are compressed to ``(group, value, weight)``; equal values of a
   group collapse into one row, so ties never blow up a partition.
2. If no group has more than ``max_window_rows`` distinct values, one window
   per group accumulates the weights in value order and the order statistics
   around each target position are read off directly.
3. Otherwise every target order statistic gets a bracket ``[lo, hi]`` that is
   narrowed with exact weighted histograms (``bins`` equal-width bins per
   bracket, one aggregation per round) until the bracket holds at most
   ``max_window_rows`` rows or a single value.  Only the rows inside the
   final brackets are ranked.

Every intermediate result has one row per group and target, or per group,
target and bin, and the data rows are only scanned, filtered and aggregated.

Rows carry an optional integer ``weight`` (a row with weight 3 counts as
three equal rows), which lets callers pre-aggregate before a join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.execution import bounded_broadcast, join_on_keys, materialize

#: Rows a single ranking window may hold before brackets are narrowed first.
MAX_WINDOW_ROWS = 2_000_000
#: Histogram bins per bracket and narrowing round.
BINS = 1024
#: Accuracy of the sketches that bracket medians; their rank error is a group's size over this.
SKETCH_ACCURACY = 1000
#: Stands for all values on one side of a bracket.
FAR = 1e300


def _fraction(p: float | Fraction) -> Fraction:
    f = p if isinstance(p, Fraction) else Fraction(p).limit_denominator(1_000_000)
    if not 0 <= f <= 1:
        raise ValueError(f"probability {p} outside [0, 1]")
    return f


def _target_sql(n: str, probs: list[Fraction]) -> tuple[list[str], list[str]]:
    """Ranks (1-based) of the two order statistics around each target, and the fractions, as SQL.

    The position ``(n - 1) p`` is split into integer and fractional parts with
    integer arithmetic, so a target like 3/20 is hit exactly.
    """
    ranks, fracs = [], []
    for f in probs:
        a, b = f.numerator, f.denominator
        whole = f"(({n} - 1) * {a}L) div {b}L"
        ranks += [f"({whole} + 1L)", f"least({whole} + 2L, {n})"]
        fracs.append(f"(cast((({n} - 1) * {a}L) % {b}L AS DOUBLE) / {b}.0D)")
    return ranks, fracs


def _interpolate_sql(lo: str, hi: str, frac: str) -> str:
    lo, hi = f"cast({lo} AS DOUBLE)", f"cast({hi} AS DOUBLE)"
    return f"CASE WHEN {frac} = 0 THEN {lo} ELSE {lo} + {frac} * ({hi} - {lo}) END"


def grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float | Fraction],
    weight: str | None = None,
    *,
    names: list[str] | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-NULL value: the keys,
    ``n`` (the total weight of non-NULL values) and one double column per
    probability (named ``q0, q1, ...`` or ``names``).  Groups whose values are
    all NULL are absent; callers left-join to keep them.  ``keys`` may be empty
    for one overall result.
    """
    fracs_in = [_fraction(p) for p in probs]
    names = names or [f"q{i}" for i in range(len(fracs_in))]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    clean = df.select(*[F.col(k) for k in keys], F.col(value).alias("_v"), w.alias("_w")).where(
        F.col("_v").isNotNull() & (F.col("_w") > 0)
    )
    compressed = materialize(clean.groupBy(*keys, "_v").agg(F.sum("_w").alias("_w")))
    widest = compressed.groupBy(*keys).count().agg(F.max("count")).first()[0]
    if not widest:
        compressed.unpersist()
        return _empty_result(df, keys, names)
    if widest <= max_window_rows:
        return _direct(compressed, keys, fracs_in, names)
    return _bracketed(compressed, keys, fracs_in, names, max_window_rows, bins)


def _empty_result(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    cols = [F.col(k) for k in keys] + [F.lit(0).cast("long").alias("n")]
    cols += [F.lit(None).cast("double").alias(nm) for nm in names]
    return df.select(*cols).limit(0)


def _direct(compressed: DataFrame, keys: list[str], probs: list[Fraction], names: list[str]) -> DataFrame:
    """Rank every distinct value of each group in one window per group."""
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    run = part.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = compressed.select(
        *keys,
        "_v",
        F.sum("_w").over(run).alias("_cum"),
        (F.sum("_w").over(run) - F.col("_w")).alias("_before"),
        F.sum("_w").over(part).alias("_n"),
    )
    ranks, _ = _target_sql("_n", probs)
    picks = [F.expr(f"max(CASE WHEN _before < {k} AND {k} <= _cum THEN _v END)").alias(f"_k{i}") for i, k in enumerate(ranks)]
    agg = ranked.groupBy(*keys).agg(F.first("_n").alias("n"), *picks)
    return _finish(agg, keys, probs, names)


def _finish(agg: DataFrame, keys: list[str], probs: list[Fraction], names: list[str]) -> DataFrame:
    """Interpolate between the picked order statistics ``_k0, _k1, ...`` of each group."""
    _, fracs = _target_sql("n", probs)
    out = [F.col(k) for k in keys] + [F.col("n")]
    out += [F.expr(_interpolate_sql(f"_k{2 * j}", f"_k{2 * j + 1}", fracs[j])).alias(nm) for j, nm in enumerate(names)]
    return agg.select(*out)


def _finite(v: F.Column) -> F.Column:
    """A finite number in the same order: infinities and NaN, which sorts last, become far ends."""
    far = 1e307
    return F.when(F.isnan(v), 4 * far).when(v > far, 2 * far).when(v < -far, -2 * far).otherwise(v)


def _in_brackets(compressed: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``compressed`` inside any open bracket of their group, tagged with the target index."""
    arrays = state.groupBy(*keys).agg(
        F.collect_list(F.struct("_t", "_lo", "_hi")).alias("_b")
    )
    joined = join_on_keys(compressed, bounded_broadcast(arrays, 200_000), keys)
    hits = F.filter("_b", lambda b: (b["_lo"] <= F.col("_v")) & (F.col("_v") <= b["_hi"]))
    return joined.select(*keys, "_v", "_w", F.explode(hits).alias("_hit")).select(
        *keys, "_v", "_w", F.col("_hit._t").alias("_t"), F.col("_hit._lo").alias("_lo"), F.col("_hit._hi").alias("_hi")
    )


def _bracketed(
    compressed: DataFrame,
    keys: list[str],
    probs: list[Fraction],
    names: list[str],
    max_window_rows: int,
    bins: int,
) -> DataFrame:
    """Narrow one bracket per target order statistic, then rank inside the brackets."""
    stats = compressed.groupBy(*keys).agg(
        F.sum("_w").alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_size")
    )
    ranks, _ = _target_sql("n", probs)
    targets = F.expr("array(" + ", ".join(f"named_struct('_t', {i}, '_k', {k})" for i, k in enumerate(ranks)) + ")")
    state = materialize(
        stats.select(*keys, "n", "_lo", "_hi", "_size", F.explode(targets).alias("_tk")).select(
            *keys, "n", F.col("_tk._t").alias("_t"), F.col("_tk._k").alias("_k"),
            "_lo", "_hi", F.lit(0).cast("long").alias("_below"), "_size",
        )
    )
    for _ in range(64):
        open_ = F.col("_size") > max_window_rows
        if state.where(open_ & (F.col("_lo") < F.col("_hi"))).limit(1).count() == 0:
            break
        wide = state.where(open_ & (F.col("_lo") < F.col("_hi")))
        rows = _in_brackets(compressed, wide, keys)
        low, high = _finite(F.col("_lo")), _finite(F.col("_hi"))
        share = F.when(high > low, (_finite(F.col("_v")) - low) / (high - low)).otherwise(0.0)
        bin_ = F.least(F.floor(share * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
        hist = rows.groupBy(*keys, "_t", bin_.alias("_bin")).agg(
            F.sum("_w").alias("_bw"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"), F.count(F.lit(1)).alias("_bsize")
        )
        run = Window.partitionBy(*keys, "_t").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_bcum", F.sum("_bw").over(run))
        chosen = (
            join_on_keys(hist, wide.select(*keys, "_t", "_k", "_below", "n"), keys + ["_t"])
            .where((F.col("_below") + F.col("_bcum") - F.col("_bw") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_bcum")))
            .select(
                *keys, "n", "_t", "_k",
                F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                (F.col("_below") + F.col("_bcum") - F.col("_bw")).alias("_below"),
                F.col("_bsize").alias("_size"),
            )
        )
        kept = join_on_keys(state, wide.select(*keys, "_t"), keys + ["_t"], "left_anti")
        new_state = materialize(kept.unionByName(chosen), reliable=True)
        new_state.count()
        state.unpersist()
        state = new_state
    else:
        raise ValueError("quantile brackets could not be narrowed")
    rows = _in_brackets(compressed, state, keys)
    local = rows.groupBy(*keys, "_t", "_v").agg(F.sum("_w").alias("_w"))
    part = Window.partitionBy(*keys, "_t")
    run = part.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = local.select(*keys, "_t", "_v", F.sum("_w").over(run).alias("_cum"), (F.sum("_w").over(run) - F.col("_w")).alias("_before"))
    picked = (
        join_on_keys(ranked, state.select(*keys, "_t", "_k", "_below", "n"), keys + ["_t"])
        .where((F.col("_below") + F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_cum")))
        .select(*keys, "n", "_t", "_v")
    )
    per_group = picked.groupBy(*keys).agg(
        F.first("n").alias("n"), *[F.expr(f"max(CASE WHEN _t = {i} THEN _v END)").alias(f"_k{i}") for i in range(len(ranks))]
    )
    return _finish(per_group, keys, probs, names)


def near_medians(rows: DataFrame, keys: list[str], values: dict[str, Column], brackets: DataFrame) -> DataFrame:
    """The values that can be a group's median, as ``keys``, ``metric``, ``value`` and weight ``w`` for ``grouped_quantiles``.

    ``brackets`` has one row per group with ``bracket_<metric>``, from ``median_bracket``.
    All values on one side of a bracket become one far value, which leaves the median
    where it is.  They are counted inside each task, so only few rows are exchanged.
    """
    brackets = brackets.select(*keys, *[F.col(f"bracket_{m}").alias(f"_b_{m}") for m in values])
    joined = join_on_keys(rows, bounded_broadcast(brackets, 200_000), keys)
    entries = []
    for m, v in values.items():
        v, low, high = v.cast("double"), F.get(f"_b_{m}", F.lit(0)), F.get(f"_b_{m}", F.lit(1))
        entries.append(F.struct(F.lit(m).alias("metric"), F.when(v < low, -FAR).when(v > high, FAR).otherwise(v).alias("value"), F.lit(1).cast("long").alias("w")))
    return joined.select(*keys, F.inline(F.array(*entries)))


def median_bracket(value: Column) -> Column:
    """An aggregate: two values of the group with its median between them, from a mergeable sketch.

    They are four times the sketch's rank error away from the middle, so about one value
    in ``SKETCH_ACCURACY / 8`` lies between them.
    """
    away = 4 / SKETCH_ACCURACY
    return F.percentile_approx(value.cast("double"), [0.5 - away, 0.5 + away], SKETCH_ACCURACY)


def approx_grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    *,
    names: list[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch (``percentile_approx``).

    Each result is a value of the group whose rank is within ``n / accuracy``
    of the target rank; memory per group is bounded by the sketch size, so hot
    groups are safe.  Same output shape as ``grouped_quantiles``.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v.cast("double"), [float(p) for p in probs], accuracy).alias("_qs"),
    )
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
