"""Positional appends and create-once tables in the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def append_table(df: DataFrame, name: str, columns: list[str] | None = None) -> None:
    """Append ``df`` to catalog table ``name`` by column position (``INSERT INTO``).

    The columns are first put in the order of ``columns`` (default: the
    frame's own order), because the insert matches positions, not names.  A
    missing table is created from the frame's schema as Parquet.  Re-running
    an append adds the rows again, as ``INSERT INTO`` does.
    """
    if columns is not None:
        df = df.select(*columns)
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target = spark.table(name).columns
        if len(target) != len(df.columns):
            raise ValueError(f"{name} has {len(target)} columns, rows have {len(df.columns)}")
        df.write.insertInto(name)
    else:
        df.write.format("parquet").saveAsTable(name)


def create_if_absent(df: DataFrame, name: str) -> bool:
    """Create catalog table ``name`` from ``df`` unless it exists.

    Returns True when the table was written.  An existing table is left
    unchanged (``CREATE TABLE IF NOT EXISTS ... AS``).
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    df.write.format("parquet").mode("ignore").saveAsTable(name)
    return True


def replace_table(df: DataFrame, name: str) -> str:
    """Put the rows of ``df``, which may be read from ``name`` itself, in place of catalog table ``name``.

    The rows are written to a new table first, so a failure leaves the old one as it was.
    Then the two tables change names; if that fails halfway, the old name is restored.
    Returns the name under which the old table is kept; drop it when it is no longer needed.
    """
    spark = df.sparkSession
    mark = uuid.uuid4().hex[:12]
    new, old = f"{name}_new_{mark}", f"{name}_before_{mark}"
    df.write.format("parquet").saveAsTable(new)
    spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
        raise
    return old
