"""Plan-shaping helpers: size-checked broadcasts, bounded collects, lineage cuts.

A lookup side is broadcast only after a cheap job has proven that it holds at
most ``max_rows`` rows; beyond that the join is left to the optimizer (sort-merge
or shuffled hash, with adaptive execution free to re-plan it at run time).
Values reach the driver only through ``collect_bounded``, which fails instead of
pulling an unbounded result.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Default bound for lookup tables that may be broadcast to every task.
BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it provably holds at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def bounded_broadcasts(frames: list[DataFrame], max_rows: int = BROADCAST_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` for several frames, with all sizes counted in one job.

    Each frame is counted with a partial aggregation (no single-partition
    limit stage); the frames are lookups, so counting them costs no more than
    the scan the join makes anyway.
    """
    if not frames:
        return []
    probes = [f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, f in enumerate(frames)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    sizes = {r["i"]: r["n"] for r in union.collect()}
    return [F.broadcast(f) if sizes.get(i, 0) <= max_rows else f for i, f in enumerate(frames)]


def collect_bounded(df: DataFrame, max_rows: int, what: str = "result") -> list:
    """Collect ``df`` to the driver, failing if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def checkpoint_dir(df: DataFrame) -> str | None:
    """The reliable checkpoint folder configured for the session, if any."""
    spark = df.sparkSession
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share.

    A local session without one gets a new temporary folder; on a cluster that is an
    error, because executors could not read each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


_persisted: ContextVar[list[DataFrame] | None] = ContextVar("persisted", default=None)


def releases_caches(job: Callable) -> Callable:
    """Decorator of jobs that write their results: what they persisted is released when they end or fail."""

    @wraps(job)
    def run(*args, **options):
        frames: list[DataFrame] = []
        token = _persisted.set(frames)
        try:
            return job(*args, **options)
        finally:
            _persisted.reset(token)
            for frame in frames:
                frame.unpersist()

    return run


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Keep ``df`` for reuse by several jobs.

    With ``reliable`` and a configured ``spark.checkpoint.dir`` the rows are
    written there and the lineage is cut, so lost executors cost nothing to
    recover.  Otherwise the rows are persisted in memory and on local disk;
    lost blocks are recomputed from the (deterministic) lineage.  Inside a job
    that ``releases_caches`` they are released with it; elsewhere they stay for
    as long as the caller's session keeps them.
    """
    if reliable and checkpoint_dir(df):
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    frames = _persisted.get()
    if frames is not None:
        frames.append(df)
    return df


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (grouping semantics), keeping one copy of each key.

    With no keys the right side must be a single row (an aggregate); it is
    joined on a constant so the plan stays an equi-join.
    """
    if not keys:
        return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one", how).drop("_one")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
