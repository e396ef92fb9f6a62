"""Relative change and drift flags as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_change(new: Column, old: Column) -> Column:
    """``(new - old) / old`` as a fraction; NULL when ``old`` is 0 or either side is NULL.

    A negative base flips the sign, as plain division does.
    """
    return F.try_divide((new - old).cast("double"), old.cast("double"))


def change_flag(change: Column, threshold: float = 0.02, two_sided: bool = False) -> Column:
    """1 when the change exceeds ``threshold`` (in absolute value if ``two_sided``), else 0.

    A NULL change gives 0.
    """
    test = F.abs(change) if two_sided else change
    return F.when(test > F.lit(threshold), 1).otherwise(0).cast("int")


def size_flag(count: Column, size: int = 100_000) -> Column:
    """10 when ``count`` exceeds ``size``, else 0 (also for NULL)."""
    return F.when(count > F.lit(size), 10).otherwise(0).cast("int")


def change_score(before: Column, after: Column) -> Column:
    """Second measurement minus the first."""
    return after - before
