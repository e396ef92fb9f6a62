"""Column-level operations: projection, renaming, casting, conforming, filtering and routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.tables import normalize_names

__all__ = [
    "keep_columns", "normalize_names", "rename_columns", "cast_columns", "conform",
    "filter_rows", "drop_incomplete", "route",
]


def keep_columns(df: DataFrame, names: Sequence[str], strict: bool = True) -> DataFrame:
    """Project onto ``names``.

    Strict projection fails on an unknown name and follows the order of
    ``names``; otherwise unknown names are ignored and the frame's own column
    order is kept.
    """
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        return df.select(*names)
    wanted = set(names)
    return df.select(*[c for c in df.columns if c in wanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that are present; others are left alone."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Change the types of the listed columns."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], values: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape rows to a target ``(name, type)`` list, in its order.

    A column comes from ``values`` (constants, aliases, expressions) if given
    there, else from the frame's column of that name, else it is NULL.
    """
    values = dict(values or {})
    cols = []
    for name, typ in schema:
        src = values.get(name, F.col(name) if name in df.columns else F.lit(None))
        cols.append(src.cast(typ).alias(name))
    return df.select(*cols)


def filter_rows(df: DataFrame, column: str, values: object | Sequence[object]) -> DataFrame:
    """Rows whose ``column`` equals the value or is one of the values (NULL never matches)."""
    if isinstance(values, (list, tuple, set, frozenset)):
        return df.where(F.col(column).isin(list(values)))
    return df.where(F.col(column) == F.lit(values))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in ``subset`` (default: every column)."""
    return df.dropna(subset=list(subset) if subset else None)


def route(key: Column, special_values: Sequence[object], special: Column, standard: Column) -> Column:
    """``special`` when ``key`` is one of ``special_values``, ``standard`` when it is another value, NULL when NULL."""
    is_special = key.isin(list(special_values))
    return F.when(is_special, special).when(~is_special, standard)
