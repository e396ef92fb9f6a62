"""Local quadratic regression (loess without robustness iterations) on a grid.

For each grid point ``x`` the nearest ``q = floor(span * n)`` rows by
``|x_i - x|`` get tricube weights ``(1 - (d_i / D)^3)^3`` (``D`` the q-th
smallest distance), and the fitted value is the intercept of the weighted
least-squares quadratic in ``x_i - x`` (Cleveland 1979).

Rows are reduced to ``(group, x, count, sum of y)``, which is all the fit needs
(every weighted sum is a sum over distinct ``x``).  Groups of up to ``DIRECT_X``
distinct values are fitted whole, one task each, so any number of them runs in
bounded memory.  Larger groups are never held in one task:

1. ``D`` for every group and grid point is found exactly by narrowing a
   bracket on the distance with weighted histograms: each round is one pass
   in which every task bins the distances of its own rows and Spark adds the
   bins up.  A bracket is done when its bin holds one distinct distance.
2. With ``D`` known, each task adds its rows' weighted moments to every grid
   point, Spark sums them per group and point, and the 3 x 3 normal
   equations are solved with Column arithmetic.

Their brackets, one per group and grid point, are kept on the driver for
``GROUPS`` groups at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreloom.operators.execution import bounded_broadcast, join_on_keys, materialize

#: Histogram bins per bracket and round.
BINS = 1024
#: Distinct x values up to which a group is fitted by one task.
DIRECT_X = 200_000
#: Larger groups whose brackets are narrowed together.
GROUPS = 64
MOMENTS = ["s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2", "npos"]


def _key(row, by: list[str]) -> tuple:
    return tuple(row[c] for c in by)


def _grid(lo: float, hi: float, points: int) -> np.ndarray:
    return lo + np.arange(points) * (hi - lo) / (points - 1)


def smooth_curve(
    df: DataFrame, by: list[str], x: str, y: str, span: float = 0.75, points: int = 80, direct_x: int = DIRECT_X
) -> DataFrame:
    """Loess fitted values of ``y`` on ``x`` per group at ``points`` equally spaced ``x`` values.

    Uses rows with both values present.  The grid runs from the group's
    minimum to maximum ``x``.  ``fitted`` is NULL when fewer than three
    distinct ``x`` values carry positive weight or the neighbourhood has zero
    width.  Returns ``by``, ``point`` (1-based), ``x`` (named as the input
    column) and ``fitted``.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = materialize(
        rows.groupBy(*by, F.col(x).cast("double").alias("_x")).agg(
            F.count(F.lit(1)).cast("double").alias("_c"), F.sum(F.col(y).cast("double")).alias("_sy")
        )
    )
    sizes = stats.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
    large = materialize(sizes.where(F.col("_size") > direct_x).select(*by, F.lit(True).alias("_large")))
    count = large.count()
    if not count:
        return _fit_whole_groups(stats, by, x, span, points)
    out = _fit_whole_groups(join_on_keys(stats, large, by, "left_anti"), by, x, span, points)
    batches = -(-count // GROUPS)
    for batch in range(batches):
        some = large.where(F.pmod(F.xxhash64(F.lit(0), *by), F.lit(batches)) == batch)
        out = out.unionByName(_fit_large_groups(join_on_keys(stats, bounded_broadcast(some), by, "left_semi"), by, x, span, points))
    return out


def _fit_whole_groups(stats: DataFrame, by: list[str], x: str, span: float, points: int) -> DataFrame:
    """The curves of groups that fit into a task."""
    schema = T.StructType([stats.schema[c] for c in by] + [
        T.StructField("point", T.IntegerType()), T.StructField("_grid", T.DoubleType()), T.StructField("_D", T.DoubleType()),
        *[T.StructField(m, T.DoubleType()) for m in MOMENTS]])

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        xs, cs, sy = (rows[c].to_numpy() for c in ("_x", "_c", "_sy"))
        grid = _grid(xs.min(), xs.max(), points)
        nearest = int(np.floor(span * cs.sum()))
        out = []
        for at in grid:
            distance = np.abs(xs - at)
            order = np.argsort(distance)
            radius = distance[order[np.searchsorted(np.cumsum(cs[order]), nearest)]] if nearest else np.nan
            out.append([at, radius, *_moments(xs, cs, sy, np.array([at]), np.array([radius]))[:, 0]])
        found = pd.DataFrame(out, columns=["_grid", "_D", *MOMENTS])
        found["point"] = np.arange(1, points + 1, dtype=np.int32)
        return _with_key(found, by, _plain_key(key))[schema.names]

    return _intercepts(stats.groupBy(*by).applyInPandas(fit, schema).withColumnRenamed("_grid", x), by, x)


def _fit_large_groups(stats: DataFrame, by: list[str], x: str, span: float, points: int) -> DataFrame:
    """The curves of at most about ``GROUPS`` groups, whose rows stay spread over all tasks."""
    groups = stats.groupBy(*by).agg(F.sum("_c").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).collect()
    state = {}
    for g in groups:
        grid = _grid(g["_lo"], g["_hi"], points)
        q = int(np.floor(span * g["_n"]))
        reach = np.maximum(grid - g["_lo"], g["_hi"] - grid)
        state[_key(g, by)] = {
            "grid": grid, "q": q, "lo": np.zeros(points), "hi": reach, "below": np.zeros(points),
            "done": np.full(points, q < 1), "D": np.full(points, np.nan),
        }
    key_fields = [stats.schema[c] for c in by]
    hist_schema = T.StructType(key_fields + [
        T.StructField("_k", T.IntegerType()), T.StructField("_bin", T.IntegerType()), T.StructField("_w", T.DoubleType()),
        T.StructField("_dmin", T.DoubleType()), T.StructField("_dmax", T.DoubleType()),
    ])
    for _ in range(64):
        if all(s["done"].all() for s in state.values()):
            break
        snapshot = {k: {f: v[f] for f in ("grid", "lo", "hi", "done")} for k, v in state.items()}

        def histograms(batches, snapshot=snapshot):
            sums: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
            for pdf in batches:
                for key, g in (pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]):
                    key = _plain_key(key)
                    st = snapshot[key]
                    xs, cs = g["_x"].to_numpy(), g["_c"].to_numpy()
                    for k in np.flatnonzero(~st["done"]):
                        d = np.abs(xs - st["grid"][k])
                        lo, hi = st["lo"][k], st["hi"][k]
                        m = (d >= lo) & (d <= hi)
                        if not m.any():
                            continue
                        dk, ck = d[m], cs[m]
                        b = np.zeros(len(dk), dtype=np.int64) if hi <= lo else np.minimum(((dk - lo) / (hi - lo) * BINS).astype(np.int64), BINS - 1)
                        if (key, k) not in sums:
                            sums[key, k] = np.zeros(BINS), np.full(BINS, np.inf), np.full(BINS, -np.inf)
                        w, dmin, dmax = sums[key, k]
                        w += np.bincount(b, weights=ck, minlength=BINS)
                        np.minimum.at(dmin, b, dk)
                        np.maximum.at(dmax, b, dk)
            # one histogram per group and grid point leaves the task, however many batches it read
            for (key, k), (w, dmin, dmax) in sums.items():
                used = np.flatnonzero(w > 0)
                res = pd.DataFrame({"_bin": used.astype(np.int32), "_w": w[used], "_dmin": dmin[used], "_dmax": dmax[used], "_k": np.int32(k)})
                yield _with_key(res, by, key)[[f.name for f in hist_schema.fields]]

        hist = stats.mapInPandas(histograms, hist_schema).groupBy(*by, "_k", "_bin").agg(
            F.sum("_w").alias("_w"), F.min("_dmin").alias("_dmin"), F.max("_dmax").alias("_dmax"))
        run = Window.partitionBy(*by, "_k").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        targets = stats.sparkSession.createDataFrame(
            [key + (int(k), float(st["q"] - st["below"][k])) for key, st in state.items() for k in np.flatnonzero(~st["done"])],
            T.StructType(key_fields + [T.StructField("_k", T.IntegerType()), T.StructField("_target", T.DoubleType())]),
        )
        picked = join_on_keys(hist.withColumn("_cum", F.sum("_w").over(run)), bounded_broadcast(targets, 10_000_000), by + ["_k"])
        picked = picked.where((F.col("_cum") - F.col("_w") < F.col("_target")) & (F.col("_target") <= F.col("_cum")))
        chosen = {(_key(r, by), r["_k"]): r for r in picked.collect()}
        for (key, k), r in chosen.items():
            st = state[key]
            st["below"][k] += r["_cum"] - r["_w"]
            st["lo"][k], st["hi"][k] = r["_dmin"], r["_dmax"]
            if r["_dmin"] == r["_dmax"]:
                st["D"][k] = r["_dmin"]
                st["done"][k] = True
    if not all(s["done"].all() for s in state.values()):
        raise ValueError("a neighbourhood's radius could not be narrowed to one distance; are there infinite values?")
    return _fit_at_grid(stats, by, x, state, points)


def _plain_key(key) -> tuple:
    """A pandas group key as a tuple in which missing values are None."""
    return tuple(None if pd.isna(k) else k for k in (key if isinstance(key, tuple) else (key,)))


def _with_key(rows: pd.DataFrame, by: list[str], key: tuple) -> pd.DataFrame:
    return rows.assign(**dict(zip(by, key)))


def _fit_at_grid(stats: DataFrame, by: list[str], x: str, state: dict, points: int) -> DataFrame:
    """Weighted moments at every grid point from task-local partial sums, then the intercept."""
    snapshot = {k: {"grid": v["grid"], "D": v["D"]} for k, v in state.items()}
    key_fields = [stats.schema[c] for c in by]
    schema = T.StructType(key_fields + [T.StructField("point", T.IntegerType())] + [T.StructField(n, T.DoubleType()) for n in MOMENTS])

    def moments(batches):
        totals: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for key, g in (pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]):
                key = _plain_key(key)
                st = snapshot[key]
                xs, cs, sy = g["_x"].to_numpy(), g["_c"].to_numpy(), g["_sy"].to_numpy()
                totals[key] = totals.get(key, 0.0) + _moments(xs, cs, sy, st["grid"], st["D"])
        for key, total in totals.items():
            res = pd.DataFrame(dict(zip(MOMENTS, total)))
            res["point"] = np.arange(1, points + 1, dtype=np.int32)
            yield _with_key(res, by, key)[[f.name for f in schema.fields]]

    sums = stats.mapInPandas(moments, schema).groupBy(*by, "point").agg(*[F.sum(n).alias(n) for n in MOMENTS])
    grid_rows = [key + (k + 1, float(v["grid"][k]), float(v["D"][k]) if np.isfinite(v["D"][k]) else None)
                 for key, v in state.items() for k in range(points)]
    grid_schema = T.StructType(key_fields + [T.StructField("point", T.IntegerType()), T.StructField(x, T.DoubleType()),
                                             T.StructField("_D", T.DoubleType())])
    grid = stats.sparkSession.createDataFrame(grid_rows, grid_schema)
    return _intercepts(join_on_keys(bounded_broadcast(grid, 10_000_000), sums, by + ["point"], "left"), by, x)


def _moments(xs: np.ndarray, cs: np.ndarray, sy: np.ndarray, grid: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Weighted moments of the rows around every grid point, in the order of ``MOMENTS``."""
    z = xs[None, :] - grid[:, None]
    with np.errstate(invalid="ignore", divide="ignore"):
        u = np.abs(z) / radius[:, None]
        w = np.nan_to_num(np.where(u < 1, (1 - u ** 3) ** 3, 0.0))
    wc, wy = w * cs[None, :], w * sy[None, :]
    return np.array([(wc * z ** j).sum(axis=1) for j in range(5)] + [(wy * z ** j).sum(axis=1) for j in range(3)] + [(w > 0).sum(axis=1)], dtype=float)


def _intercepts(out: DataFrame, by: list[str], x: str) -> DataFrame:
    """Solve the normal equations of every grid point for the fitted value."""
    s = [F.col(f"s{j}") for j in range(5)]
    t = [F.col(f"t{j}") for j in range(3)]
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    num = _det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4])
    ok = (F.col("_D") > 0) & (F.col("npos") >= 3) & (det != 0)
    return out.select(*by, "point", x, F.when(ok, num / det).alias("fitted"))


def _det3(a: Column, b: Column, c: Column, d: Column, e: Column, f: Column, g: Column, h: Column, i: Column) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
