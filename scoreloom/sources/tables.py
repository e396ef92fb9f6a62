"""Reading tables by name from a Parquet folder or a catalog database."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``source``.

    ``source`` is either a folder holding ``<name>.parquet`` (a file or a
    directory of part files) or the name of a catalog database, in which case
    ``<source>.<name>`` is read with ``spark.table``.  Nothing is read until an
    action runs, so filters and projections applied by the caller reach the
    Parquet scan.
    """
    if os.sep in source or source.startswith(".") or os.path.isdir(source):
        return spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    return spark.table(f"{source}.{name}")


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` of ``source``, as in ``load_table``, read as a stream of the files that it has and gets."""
    if os.sep in source or source.startswith(".") or os.path.isdir(source):
        # a stream takes a single file only by a pattern
        return spark.readStream.schema(load_table(spark, source, name).schema).parquet(os.path.join(source, f"{{{name}}}.parquet"))
    return spark.readStream.table(f"{source}.{name}")


def normalize_name(name: str) -> str:
    """Lower snake case: trim, lower-case, and turn runs of other characters into '_'."""
    out = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return out or "column"


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case; two columns mapping to one name is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row, ``NA`` as missing and lower snake case names.

    Lines may end in LF, CRLF or a bare CR.  With ``schema`` the header names are
    replaced by the schema's names (by position) and values are parsed to its
    types; without it, types are inferred.
    """
    reader = spark.read.option("header", True).option("nullValue", "NA")
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", True).csv(path)
    return normalize_names(reader.option("inferSchema", True).csv(path))


def read_with_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: normalized names, declared order and types.

    Names are matched after normalization; a missing column is an error.
    """
    df = normalize_names(df)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
