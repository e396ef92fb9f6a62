"""Wide-to-long and long-to-wide reshaping, aligned by key and column name.

Nothing here relies on row position: melted values carry the name of the
column they came from, visit measures are paired with the same visit's age
by column name, and pivots align values by key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], measures: list[str], var: str = "variable", value: str = "value") -> DataFrame:
    """One row per input row and measure: the ids, the measure's column name and its value (NULLs kept)."""
    return df.unpivot(ids, measures, var, value)


def melt_visits(
    df: DataFrame,
    ids: list[str],
    visits: Mapping[int, Mapping[str, str | None]],
    visit: str = "visit",
) -> DataFrame:
    """One row per input row and visit, with that visit's columns under common names.

    ``visits`` maps a visit number to ``{output name: source column}``; a
    ``None`` source gives NULL (a measure that visit lacks).  Every visit must
    name the same outputs.  Rows are never dropped.
    """
    names = list(next(iter(visits.values())).keys())
    types = {n: next(df.schema[c].dataType for v in visits.values() if (c := v[n]) is not None) for n in names}
    structs = []
    for k, cols in visits.items():
        fields: list[Column] = [F.lit(k).cast("int").alias(visit)]
        for n in names:
            src = cols[n]
            fields.append((F.col(src) if src is not None else F.lit(None)).cast(types[n]).alias(n))
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))


def pivot_times(
    df: DataFrame,
    keys: list[str],
    time: str,
    values: Mapping[str, str],
    times: list[int],
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """One wide row per key: ``<prefix>_t<T>`` holds the largest non-NULL value at time ``T``.

    ``values`` maps a value column to its output prefix; times not listed are
    ignored.  ``carry`` maps columns to output names that keep their smallest
    non-NULL value per key.  Done in one aggregation, without a pivot's extra
    pass to discover the times.
    """
    aggs = [F.min(c).alias(out) for c, out in (carry or {}).items()]
    for col, prefix in values.items():
        aggs += [F.max(F.when(F.col(time) == F.lit(t), F.col(col))).alias(f"{prefix}_t{t}") for t in times]
    return df.groupBy(*keys).agg(*aggs)
