"""Quantile bands and global ranks without a single-partition window.

``rank_buckets`` needs only the cut points (a handful of numbers), computed by
the bounded quantile operator, after which every row is banded by a literal
array comparison inside its own partition: no shuffle and no sort of the data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.execution import bounded_broadcast, join_on_keys, materialize
from scoreloom.operators.quantiles import approx_grouped_quantiles, grouped_quantiles


def band_cut_points(df: DataFrame, column: str, step: float = 0.05, exact: bool = True, accuracy: int = 10_000) -> list[float]:
    """Interior quantile cut points at ``step, 2 step, ...`` of the non-NULL values of ``column``.

    Exact cuts use linear interpolation between order statistics; approximate
    cuts are data values whose rank is within ``n / accuracy`` of the target.
    Returns an empty list when there are no values.
    """
    bands = round(1 / step)
    if abs(bands * step - 1) > 1e-9:
        raise ValueError(f"step {step} does not divide 1")
    probs = [Fraction(j, bands) for j in range(1, bands)]
    if exact:
        q = grouped_quantiles(df, [], column, probs)
    else:
        q = approx_grouped_quantiles(df, [], column, [float(p) for p in probs], accuracy=accuracy)
    row = q.first()
    if row is None or row["n"] == 0:
        return []
    return [float(row[f"q{i}"]) for i in range(len(probs))]


def band_column(value: Column, cuts: list[float], descending: bool = True) -> Column:
    """Band number of ``value`` given ascending ``cuts``: 1 plus the cuts beyond the value.

    With ``descending`` band 1 holds the largest values; equal values share a
    band and a value equal to a cut takes the better (lower-numbered) band.
    NULL values get a NULL band.
    """
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    beyond = F.filter(arr, (lambda k: k > value) if descending else (lambda k: k < value))
    return F.when(value.isNull(), F.lit(None)).otherwise(F.size(beyond) + 1).cast("int")


def rank_buckets(
    df: DataFrame,
    column: str,
    step: float = 0.05,
    descending: bool = True,
    exact: bool = True,
    output: str = "ranks",
) -> DataFrame:
    """Add ``output``: the ``1/step`` quantile band of ``column`` (band 1 most valuable when descending).

    ``df`` is read once for the cut points and once more for the output, so
    pass a persisted frame when it is expensive to compute.
    """
    cuts = band_cut_points(df, column, step, exact)
    return df.withColumn(output, band_column(F.col(column), cuts, descending))


def global_ranks(df: DataFrame, value: str, chunk: int = 100_000, bucket_values: int = 1_000_000) -> DataFrame:
    """Ranks ``1..n`` of the non-NULL values of ``value`` in ascending order, one row per value occurrence.

    Equal values take consecutive ranks.  Returns ``rank`` (long), ``value``
    and ``n``.  No single task sorts all rows: distinct values are counted,
    range-partitioned into buckets of about ``bucket_values`` distinct values
    (Spark samples the boundaries), ranked inside their bucket and offset by
    the counts of earlier buckets, which come from a window over the small
    per-bucket totals table.  Runs of equal values are emitted in chunks of
    ``chunk`` ranks spread over partitions.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts)
    stats = counts.agg(F.count(F.lit(1)).alias("d"), F.sum("_c").alias("n"), F.max("_c").alias("hot")).first()
    distinct, n = int(stats["d"] or 0), int(stats["n"] or 0)
    if distinct == 0:
        return df.select(F.lit(0).cast("long").alias("rank"), v.alias("value"), F.lit(0).cast("long").alias("n")).limit(0)
    buckets = max(1, -(-distinct // bucket_values))
    ranged = materialize(counts.repartitionByRange(buckets, "_v").withColumn("_b", F.spark_partition_id()))
    totals = ranged.groupBy("_b").agg(F.sum("_c").alias("_t"), F.min("_v").alias("_first"))
    before = F.sum("_t").over(Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_b", F.coalesce(before, F.lit(0)).cast("long").alias("_offset"))
    run = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = join_on_keys(ranged, bounded_broadcast(offsets, 10_000_000), ["_b"]).select(
        "_v", "_c", (F.col("_offset") + F.sum("_c").over(run) - F.col("_c") + 1).alias("_start")
    )
    last_chunk = F.floor((F.col("_c") - 1) / F.lit(chunk)).cast("long")
    chunks = starts.select(
        "_v", "_c", "_start", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_k")
    ).select(
        "_v",
        (F.col("_start") + F.col("_k") * F.lit(chunk)).alias("_lo"),
        F.least(F.col("_start") + F.col("_c") - 1, F.col("_start") + (F.col("_k") + 1) * F.lit(chunk) - 1).alias("_hi"),
    )
    if int(stats["hot"] or 0) > chunk:
        chunks = chunks.repartition("_v", "_lo")
    return chunks.select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("rank"), F.col("_v").alias("value"), F.lit(n).cast("long").alias("n")
    )


def running_totals(
    df: DataFrame, order: list[Column], totals: dict[str, Column], within: list[str] | None = None, rank: str = "rank", bucket_rows: int = 1_000_000
) -> DataFrame:
    """Add ``rank`` (from 1, without gaps) and sums over all rows up to this one, in a global order.

    ``order`` must tell all rows apart.  ``totals`` maps output names to the summed columns
    (NULL counts as 0); with ``within`` every group starts anew.  The rows are
    range-partitioned into buckets of about ``bucket_rows``; a window adds up each bucket, and
    the totals of earlier buckets, a table of one row per bucket and group, are added to that.
    """
    within = within or []
    buckets = max(1, -(-df.count() // bucket_rows))
    value = {name: F.coalesce(c, F.lit(0)) for name, c in totals.items()}
    keyed = df.select("*", *[c.alias(f"_o{i}") for i, c in enumerate(order)], *[c.alias(f"_t_{n}") for n, c in value.items()])
    names = [f"_o{i}" for i in range(len(order))]
    ranged = materialize(keyed.repartitionByRange(buckets, *within, *names).withColumn("_bucket", F.spark_partition_id()), reliable=True)
    sums = ranged.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_t_{n}").alias(f"_s_{n}") for n in totals])
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*within, "_bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_b{c}") for c in ["_n", *[f"_s_{n}" for n in totals]]])
    run = Window.partitionBy(*within, "_bucket").orderBy(*names).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = join_on_keys(ranged, bounded_broadcast(offsets), [*within, "_bucket"])
    return added.select(
        *df.columns, (F.col("_b_n") + F.count(F.lit(1)).over(run)).alias(rank),
        *[(F.col(f"_b_s_{n}") + F.sum(f"_t_{n}").over(run)).alias(n) for n in totals])
