"""Merging extract loads: one current row per contact, however often and in whatever order loads arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.execution import materialize, releases_caches
from scoreloom.sources.sinks import create_if_absent, replace_table
from scoreloom.sources.tables import load_table

CONTACT = ["individual_original_skey", "organization_skey", "campaign_group", "ac_product_skey"]


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """A digest of the values of ``columns``; NULL differs from every value, 0.0 and -0.0 are equal."""
    value = lambda c: (F.col(c) + F.lit(0.0) if dict(df.dtypes)[c] == "double" else F.col(c)).cast("string")
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in columns]))


def merge_loads(load: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """One row per contact: its row with the latest ``loaded_at``, whole and unchanged.

    Different rows of the same load time are compared column by column: the lowest value
    wins, NULL comes last.  ``first_loaded_at`` is the earliest load; ``versions`` holds a digest of each
    different row seen so far, so that a load that arrives twice changes nothing.  ``merged`` is
    an earlier result to build on.
    """
    columns = load.columns
    rows = load if merged is None else load.unionByName(merged.select(*columns, "first_loaded_at", "versions"), allowMissingColumns=True)
    # few rows share a contact, so they travel as they are: digests and the state of the aggregates would double their size
    rows = rows.repartition(*CONTACT)
    new = {"first_loaded_at": F.col("loaded_at"), "versions": F.array(row_digest(rows, columns))}
    rows = rows.withColumns({c: x if merged is None else F.coalesce(c, x) for c, x in new.items()})
    others = [c for c in columns if c not in CONTACT and c != "loaded_at"]
    age = F.expr("timestamp_ntz'9999-12-31 00:00:00' - loaded_at").alias("age")
    current = F.min(F.struct(age, *[x for c in others for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))], "loaded_at")).alias("_row")
    found = rows.groupBy(*CONTACT).agg(current, F.min("first_loaded_at").alias("first_loaded_at"), F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions"))
    return found.select(*[F.col(c) if c in CONTACT else F.col(f"_row.{c}").alias(c) for c in columns], "first_loaded_at", "versions")


def audience(merged: DataFrame) -> DataFrame:
    """The merged contacts with the number of their different rows, ``n_versions``, in place of the digests."""
    return merged.select(*[c for c in merged.columns if c not in ("first_loaded_at", "versions")], F.size("versions").cast("long").alias("n_versions"), "first_loaded_at")


@releases_caches
def take_in_load(load: DataFrame, name: str) -> str | None:
    """Merge ``load`` into catalog table ``name``, which is created if it is missing.

    A failed load leaves the table as it was.  Returns the name under which the table of
    before is kept, None for a new table or a load that brought nothing new.
    """
    spark = load.sparkSession
    if create_if_absent(merge_loads(load), name):
        return None
    stored = spark.table(name)
    merged = materialize(merge_loads(load, stored), reliable=True)
    size = lambda df: df.agg(F.sum(F.size("versions"))).first()[0]
    return None if size(merged) == size(stored) else replace_table(merged, name)


def merged_audience_job(spark: SparkSession, source: str) -> DataFrame:
    """The current row of every contact in the extract."""
    return audience(merge_loads(load_table(spark, source, "scoring_extract")))
