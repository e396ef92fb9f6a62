"""Panel helpers: per-subject differences, centring and split-apply-combine."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lag_difference(df: DataFrame, subject: Sequence[str], order: Sequence[str], value: str, output: str | None = None) -> DataFrame:
    """Add ``value`` minus its value on the subject's previous row (NULL on the first row).

    The window is partitioned by subject, so each task sorts only its own
    subjects' rows.
    """
    w = Window.partitionBy(*subject).orderBy(*order)
    return df.withColumn(output or f"{value}_change", F.col(value) - F.lag(value).over(w))


def center(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract each column's mean over all rows; the means are one small aggregate."""
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return df.withColumns({c: F.col(c) - F.lit(means[c] if means[c] is not None else 0.0) for c in columns})


def apply_groups(
    df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Split-apply-combine with a pandas function per group.

    Each group is handed whole to one task, so use it only for groups known to
    be small; reductions and lags that Spark expresses natively (standard
    deviations, lags, counts) should use those instead.
    """
    return df.groupBy(*by).applyInPandas(fn, schema)
