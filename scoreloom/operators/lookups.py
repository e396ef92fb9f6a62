"""Scoring lookups: product keys, model key, profit factors and marketing costs.

Every lookup is a filter on a small dimension table.  Campaign, codes and dates
are parameters; no business code is fixed here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The five parts of a profit-factor key, in the order the extract matches them.
FACTOR_KEY = [
    "product_code_lookup_ppf",
    "gendermfu_lookup_ppf",
    "automated_payment_flag",
    "ppf_general",
    "organizationppfsegment",
]
#: The extract columns that meet ``FACTOR_KEY`` part by part.
EXTRACT_FACTOR_KEY = [
    "ppf_prod_cd",
    "gendermfu_extract",
    "automated_payment_flag",
    "billtype",
    "organizationppfsegment",
]
#: Matching model rows deduplicated on the driver; more are deduplicated by Spark.
MODEL_ROWS = 1_000
COST_COLUMNS = ["prod_code", "score_segment_skey", "mktcost", "sa_cost_pm", "variable_cost_pb"]


def product_keys(products: DataFrame, campaign: int, codes: str | list[str]) -> DataFrame:
    """Distinct product surrogate keys of ``campaign`` for the product code(s).

    Codes compare exactly: case and white space count.
    """
    codes = [codes] if isinstance(codes, str) else list(codes)
    return (
        products.where((F.col("campaign_group") == F.lit(campaign)) & F.col("product_code").isin(codes))
        .select("ac_product_skey")
        .distinct()
    )


def model_key_frame(models: DataFrame, campaign: int, model_id: int) -> DataFrame:
    """Distinct score model keys of ``campaign`` and ``model_id`` (normally one row)."""
    return (
        models.where((F.col("campaign_group") == F.lit(campaign)) & (F.col("model_id") == F.lit(model_id)))
        .select("score_model_skey")
        .distinct()
    )


def score_model_key(models: DataFrame, campaign: int, model_id: int) -> int:
    """The one score model key of ``campaign`` and ``model_id``.

    Fails when no row matches or matching rows disagree, so a scoring run
    never stamps a wrong or missing key on its facts.
    """
    matching = models.where((F.col("campaign_group") == F.lit(campaign)) & (F.col("model_id") == F.lit(model_id)))
    rows = matching.select("score_model_skey").limit(MODEL_ROWS + 1).collect()
    if len(rows) > MODEL_ROWS:
        rows = model_key_frame(models, campaign, model_id).limit(2).collect()
    keys = {r[0] for r in rows}
    if len(keys) != 1 or None in keys:
        raise LookupError(
            f"campaign {campaign}, model {model_id}: expected one score model key, found {len(keys)}"
        )
    return int(keys.pop())


def profit_factors_as_of(rates: DataFrame, family: str, as_of: dt.date | str) -> DataFrame:
    """Profit factor versions in force on ``as_of`` for one product family.

    For each five-part key (NULL parts group together) the rows dated on the
    latest ``effective_date`` on or before ``as_of`` are kept; exact repeats
    count once and differing amounts on that date all stay.  Keys whose only
    versions are later are absent.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cols = FACTOR_KEY + ["ppf_amount", "effective_date"]
    candidates = (
        rates.where((F.col("family") == F.lit(family)) & (F.col("effective_date") <= F.lit(as_of)))
        .select(*cols)
        .distinct()
    )
    latest = F.max("effective_date").over(Window.partitionBy(*FACTOR_KEY))
    return candidates.withColumn("_latest", latest).where(F.col("effective_date") == F.col("_latest")).drop("_latest")


def marketing_costs(segments: DataFrame, cost_code: str, family: str, campaign: int) -> DataFrame:
    """Cost terms and segment key per product for one cost code, family and campaign."""
    return segments.where(
        (F.col("cost_code") == F.lit(cost_code))
        & (F.col("family") == F.lit(family))
        & (F.col("campaign_group") == F.lit(campaign))
    ).select(*COST_COLUMNS)


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def lookup_key_check(
    products: DataFrame,
    models: DataFrame,
    segments: DataFrame,
    rates: DataFrame,
    campaign: int,
    family: str,
    as_of: dt.date | str,
) -> DataFrame:
    """Lookup keys that would multiply or break scoring rows, one row per offending key.

    * ``product_keys``: (campaign, product_code) with several distinct product keys;
    * ``score_models``: (campaign, model_id) with several distinct model keys;
    * ``marketing_costs``: (cost_code, prod_code) with several rows in the
      campaign and family;
    * ``profit_factors``: a five-part key with several rows in force on ``as_of``.

    ``key_text`` joins the key parts with '|' (NULL as empty).
    """
    camp = F.col("campaign_group") == F.lit(campaign)
    prod = (
        products.where(camp)
        .groupBy("campaign_group", "product_code")
        .agg(F.count_distinct("ac_product_skey").alias("n_rows"))
        .select(F.lit("product_keys").alias("lookup"), _key_text(["campaign_group", "product_code"]).alias("key_text"), "n_rows")
    )
    mod = (
        models.where(camp)
        .groupBy("campaign_group", "model_id")
        .agg(F.count_distinct("score_model_skey").alias("n_rows"))
        .select(F.lit("score_models").alias("lookup"), _key_text(["campaign_group", "model_id"]).alias("key_text"), "n_rows")
    )
    cost = (
        segments.where(camp & (F.col("family") == F.lit(family)))
        .groupBy("cost_code", "prod_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("marketing_costs").alias("lookup"), _key_text(["cost_code", "prod_code"]).alias("key_text"), "n_rows")
    )
    fac = (
        profit_factors_as_of(rates, family, as_of)
        .groupBy(*FACTOR_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("profit_factors").alias("lookup"), _key_text(FACTOR_KEY).alias("key_text"), "n_rows")
    )
    return prod.unionByName(mod).unionByName(cost).unionByName(fac).where(F.col("n_rows") > 1)
