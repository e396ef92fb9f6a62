"""Campaign scoring: audience, inference, pricing, profit bands and the score fact.

A scoring run reads a campaign's extract rows for one or two products, runs
the caller's response-probability and premium models, prices every contact
(expected premium, profit, marketing cost, efficiency), bands contacts into
twenty profit bands over the whole run and appends 22-column rows to the
score fact table.

Plan shape: the extract is filtered by campaign and product key inside the
Parquet scan; the profit-factor and cost lookups are broadcast after a size
check, so the extract is never shuffled; the priced rows are kept once and read
twice (cut points, then output), so predictions are not recomputed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import economics as econ
from scoreloom.operators.columns import route
from scoreloom.operators.execution import bounded_broadcasts, materialize, releases_caches
from scoreloom.operators.inference import Model, apply_model, load_models
from scoreloom.operators.lookups import (
    EXTRACT_FACTOR_KEY,
    FACTOR_KEY,
    lookup_key_check,
    marketing_costs,
    model_key_frame,
    product_keys,
    profit_factors_as_of,
    score_model_key,
)
from scoreloom.operators.ranking import band_column, band_cut_points
from scoreloom.sources.sinks import append_table
from scoreloom.sources.tables import load_table

#: Product keys resolved to at most this many values go into the scan as a literal IN list.
LITERAL_KEYS = 10_000
#: Lookup rows that may be broadcast to every task.
LOOKUP_ROWS = 1_000_000


@dataclass(frozen=True)
class ScoringConfig:
    """What distinguishes one scoring job from another."""

    name: str
    product_codes: tuple[str, ...]
    special_cost_code: str
    standard_cost_code: str
    model_id: int
    premium_needs_contract: bool
    family: str = "ACC"
    factor_date: dt.date = dt.date(2016, 8, 5)
    special_contracts: tuple[int, ...] = (4500218,)
    sa_scale: float = 1.0
    band_step: float = 0.05


#: Non-contributory product: premiums are only computed for contacts with a contract.
NONCONTRIBUTORY = ScoringConfig(
    name="noncontributory", product_codes=("NCB1",), special_cost_code="431",
    standard_cost_code="429", model_id=135, premium_needs_contract=True,
)
#: Customer and prospect products, scored and banded together.
PROSPECTIVE = ScoringConfig(
    name="prospective", product_codes=("CUS2", "PRS2"), special_cost_code="430",
    standard_cost_code="428", model_id=134, premium_needs_contract=False,
)

FACT_COLUMNS = [
    ("score_skey", "bigint"), ("individual_original_skey", "bigint"), ("organization_skey", "bigint"),
    ("score_model_skey", "bigint"), ("score_segment_skey", "bigint"), ("ac_product_skey", "bigint"),
    ("model_calculation_number", "double"), ("model_score", "double"), ("adjusted_model_score", "double"),
    ("total_annual_renewal_premium", "double"), ("average_annual_renewal_premium", "double"),
    ("present_value_future_profit", "double"), ("potential_profit", "double"), ("marketing_cost", "double"),
    ("marketing_efficiency", "double"), ("pentile_number", "int"), ("auto_quality_score", "double"),
    ("student_loan_prospect_skey", "bigint"), ("conversion_score", "double"), ("aum_score", "double"),
    ("retention_score", "double"), ("retention_pentile", "int"),
]
FACT_NAMES = [c for c, _ in FACT_COLUMNS]

ECONOMICS_COLUMNS = [
    "individual_original_skey", "organization_skey", "ac_product_skey", "contract", "score_segment_skey",
    "prob_score", "average_annual_renewal_premium", "total_annual_renewal_premium", "potential_profit",
    "marketing_cost", "present_value_future_profit", "marketing_efficiency",
]


def contact_history_response(df: DataFrame) -> Column:
    """Default response model: logistic in the 24-month contact count (missing counts as 0)."""
    n = F.coalesce(F.col("numtotall24mo"), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(3.0) - F.lit(0.1) * n))


def quoted_premium(df: DataFrame) -> Column:
    """Default premium model: the premium quoted on the extract row."""
    return F.col("quoted_premium")


@dataclass(frozen=True)
class ScoringTables:
    """The tables a scoring run and its checks read."""

    extract: DataFrame
    products: DataFrame
    rates: DataFrame
    segments: DataFrame
    models: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "ScoringTables":
        return cls(
            extract=load_table(spark, source, "scoring_extract"),
            products=load_table(spark, source, "product_keys"),
            rates=load_table(spark, source, "profit_factors"),
            segments=load_table(spark, source, "score_segment"),
            models=load_table(spark, source, "score_models"),
        )


def campaign_audience(extract: DataFrame, products: DataFrame, campaign: int, codes: tuple[str, ...] | list[str]) -> DataFrame:
    """Extract rows of ``campaign`` whose product key belongs to one of the product ``codes``.

    Rows are returned unchanged, repeats included.  When the resolved keys are
    few (the normal case) they are pushed into the scan as a literal IN list;
    otherwise a semi-join does the filtering.
    """
    keys = product_keys(products, campaign, list(codes))
    in_campaign = extract.where(F.col("campaign_group") == F.lit(campaign))
    found = keys.limit(LITERAL_KEYS + 1).collect()
    if len(found) <= LITERAL_KEYS:
        values = [r[0] for r in found if r[0] is not None]
        return in_campaign.where(F.col("ac_product_skey").isin(values)) if values else in_campaign.limit(0)
    return in_campaign.join(keys, "ac_product_skey", "left_semi").select(*extract.columns)


def _factor_condition() -> list[Column]:
    """Exact equality of the extract's five key columns with the (prefixed) factor key."""
    return [F.col(a) == F.col(f"f_{b}") for a, b in zip(EXTRACT_FACTOR_KEY, FACTOR_KEY)]


def _cost_side(segments: DataFrame, code: str, config: ScoringConfig, campaign: int, tag: str) -> DataFrame:
    costs = marketing_costs(segments, code, config.family, campaign)
    return costs.select(*[F.col(c).alias(f"{tag}_{c}") for c in costs.columns])


def price_contacts(
    scored: DataFrame, rates: DataFrame, segments: DataFrame, campaign: int, config: ScoringConfig
) -> DataFrame:
    """Price scored audience rows (``prob_score`` and ``amount`` present).

    Inner joins to the profit factors in force (five-part key, exact strings)
    and to both cost tables on the product code: a row lacking any of the
    three vanishes and repeated lookup keys multiply rows.  The special
    contract takes the special cost table and segment key, other contracts the
    standard one, and a NULL contract neither (NULL segment, cost and profit).
    """
    factors = profit_factors_as_of(rates, config.family, config.factor_date)
    factors = factors.select(*[F.col(c).alias(f"f_{c}") for c in FACTOR_KEY], "ppf_amount")
    cond = _factor_condition()
    special = _cost_side(segments, config.special_cost_code, config, campaign, "s")
    standard = _cost_side(segments, config.standard_cost_code, config, campaign, "t")
    factors, special, standard = bounded_broadcasts([factors, special, standard], LOOKUP_ROWS)
    joined = (
        scored.join(factors, cond, "inner")
        .join(special, F.col("ppf_prod_cd") == F.col("s_prod_code"), "inner")
        .join(standard, F.col("ppf_prod_cd") == F.col("t_prod_code"), "inner")
    )
    contract = F.col("contract")

    def routed(name: str) -> Column:
        return route(contract, config.special_contracts, F.col(f"s_{name}"), F.col(f"t_{name}"))

    p, amount = F.col("prob_score"), F.col("amount")
    has_contract = contract.isNotNull()
    average = F.when(has_contract, amount) if config.premium_needs_contract else amount
    total = econ.expected_premium(p, average)
    potential = F.when(has_contract, econ.potential_profit(econ.expected_premium(p, amount), F.col("ppf_amount")))
    cost = econ.marketing_cost(p, routed("mktcost"), routed("sa_cost_pm"), routed("variable_cost_pb"), config.sa_scale)
    return (
        joined.select(
            "individual_original_skey", "organization_skey", "ac_product_skey", "contract",
            routed("score_segment_skey").cast("bigint").alias("score_segment_skey"),
            p.alias("prob_score"),
            average.alias("average_annual_renewal_premium"),
            total.alias("total_annual_renewal_premium"),
            potential.alias("potential_profit"),
            cost.alias("marketing_cost"),
        )
        .withColumn("present_value_future_profit", econ.net_profit(F.col("potential_profit"), F.col("marketing_cost")))
        .withColumn(
            "marketing_efficiency",
            econ.marketing_efficiency(F.col("present_value_future_profit"), F.col("marketing_cost")),
        )
    )


#: Predictions without trained models: response by contact history, and the quoted premium.
UNTRAINED = (contact_history_response, quoted_premium)


def score_audience(audience: DataFrame, models: Model = UNTRAINED, partitions: int | None = None) -> DataFrame:
    """Add ``prob_score`` and ``amount`` from one model with both outputs or from a pair of models.

    ``partitions`` spreads the rows evenly over that many tasks first, at the cost of a
    shuffle; it pays off for slow models on few or uneven input files.
    """
    return apply_model(audience.repartition(partitions) if partitions else audience, models, "prob_score", "amount")


def contact_economics(
    tables: ScoringTables,
    campaign: int,
    config: ScoringConfig = PROSPECTIVE,
    models: Model = UNTRAINED,
    partitions: int | None = None,
) -> DataFrame:
    """Expected premium, profit, marketing cost and efficiency per audience contact, before banding."""
    audience = campaign_audience(tables.extract, tables.products, campaign, config.product_codes)
    scored = score_audience(audience, models, partitions)
    return price_contacts(scored, tables.rates, tables.segments, campaign, config).select(*ECONOMICS_COLUMNS)


def unpriced_contacts(tables: ScoringTables, campaign: int, config: ScoringConfig = PROSPECTIVE) -> DataFrame:
    """Audience rows that pricing drops, with the reason.

    ``no_profit_factor`` when no factor in force matches the five-part key (a
    NULL part never matches), otherwise ``no_cost_row`` when the special or
    the standard cost table lacks the product code.  Repeated rows stay
    repeated.  Only distinct lookup keys are joined, so no row is multiplied.
    """
    audience = campaign_audience(tables.extract, tables.products, campaign, config.product_codes)
    factor_keys = profit_factors_as_of(tables.rates, config.family, config.factor_date)
    factor_keys = factor_keys.select(*[F.col(c).alias(f"f_{c}") for c in FACTOR_KEY]).distinct()
    factor_keys = factor_keys.withColumn("_has_factor", F.lit(True))
    cond = _factor_condition()

    def codes(code: str, flag: str) -> DataFrame:
        c = marketing_costs(tables.segments, code, config.family, campaign).select(F.col("prod_code").alias(f"{flag}_code")).distinct()
        return c.withColumn(flag, F.lit(True))

    factor_keys, s_codes, t_codes = bounded_broadcasts(
        [factor_keys, codes(config.special_cost_code, "_has_s"), codes(config.standard_cost_code, "_has_t")], LOOKUP_ROWS
    )
    checked = (
        audience.join(factor_keys, cond, "left")
        .join(s_codes, F.col("ppf_prod_cd") == F.col("_has_s_code"), "left")
        .join(t_codes, F.col("ppf_prod_cd") == F.col("_has_t_code"), "left")
    )
    reason = (
        F.when(F.col("_has_factor").isNull(), F.lit("no_profit_factor"))
        .when(F.col("_has_s").isNull() | F.col("_has_t").isNull(), F.lit("no_cost_row"))
    )
    return checked.select(
        "individual_original_skey", "organization_skey", "ac_product_skey", "ppf_prod_cd",
        "gendermfu_extract", "billtype", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def add_profit_bands(priced: DataFrame, step: float = 0.05, exact: bool = True, output: str = "pentile_number") -> DataFrame:
    """Band every priced row by ``present_value_future_profit`` over the whole run (band 1 best)."""
    cuts = band_cut_points(priced, "present_value_future_profit", step, exact)
    return priced.withColumn(output, band_column(F.col("present_value_future_profit"), cuts, descending=True))


def to_fact(banded: DataFrame, model_key: int) -> DataFrame:
    """The 22 score-fact columns, in table order."""
    null = F.lit(None)
    values = {
        "score_skey": F.lit(0),
        "score_model_skey": F.lit(model_key),
        "model_calculation_number": F.col("prob_score"),
        "model_score": F.col("prob_score"),
        "adjusted_model_score": F.col("prob_score"),
        "auto_quality_score": null, "student_loan_prospect_skey": null, "conversion_score": null,
        "aum_score": null, "retention_score": null, "retention_pentile": null,
    }
    return banded.select(*[values.get(c, F.col(c)).cast(t).alias(c) for c, t in FACT_COLUMNS])


def score_run(
    tables: ScoringTables,
    campaign: int,
    config: ScoringConfig,
    models: Model = UNTRAINED,
    exact_bands: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One scoring run: the 22-column fact rows for ``campaign``.

    The model key is resolved first, so a missing or ambiguous key fails the
    run before anything is computed or written.
    """
    model_key = score_model_key(tables.models, campaign, config.model_id)
    priced = materialize(contact_economics(tables, campaign, config, models, partitions))
    return to_fact(add_profit_bands(priced, config.band_step, exact_bands), model_key)


@releases_caches
def run_scoring_job(
    spark: SparkSession,
    source_db: str,
    target_db: str,
    campaign: int,
    config: ScoringConfig,
    models: Model,
    partitions: int | None = None,
) -> DataFrame:
    """Score ``campaign`` from ``source_db`` and append the facts to ``target_db.score_fact``.

    ``models`` is a model with both outputs or a pair (response, premium); saved
    pipelines can be given by their paths.  Without models nothing is written.  Rows are
    appended by column position; a rerun appends them again.  Returns the appended rows.
    """
    if models is None:
        raise ValueError("facts are only written with models")
    fact = score_run(ScoringTables.load(spark, source_db), campaign, config, load_models(models), partitions=partitions)
    fact = materialize(fact, reliable=True)
    append_table(fact, f"{target_db}.score_fact", FACT_NAMES)
    return fact


# Jobs over a source folder or database, with the parameters of a routine run.

def campaign_audience_job(spark: SparkSession, source: str, campaign: int = 201712, config: ScoringConfig = PROSPECTIVE) -> DataFrame:
    """The prospective audience of a campaign."""
    t = ScoringTables.load(spark, source)
    return campaign_audience(t.extract, t.products, campaign, config.product_codes)


def product_key_job(spark: SparkSession, source: str, campaign: int = 201712, code: str = "PRS2") -> DataFrame:
    """Product surrogate keys of one campaign and product code."""
    return product_keys(load_table(spark, source, "product_keys"), campaign, code)


def score_model_key_job(spark: SparkSession, source: str, campaign: int = 201712, model_id: int = PROSPECTIVE.model_id) -> DataFrame:
    """The score model key of a run, validated to be unique."""
    models = load_table(spark, source, "score_models")
    score_model_key(models, campaign, model_id)
    return model_key_frame(models, campaign, model_id)


def profit_factors_job(spark: SparkSession, source: str, family: str = "ACC", as_of: str = "2016-08-05") -> DataFrame:
    """Profit factors in force on a date."""
    return profit_factors_as_of(load_table(spark, source, "profit_factors"), family, as_of)


def marketing_cost_job(spark: SparkSession, source: str, cost_code: str = "430", family: str = "ACC", campaign: int = 201712) -> DataFrame:
    """Cost terms for one cost code, family and campaign."""
    return marketing_costs(load_table(spark, source, "score_segment"), cost_code, family, campaign)


def contact_economics_job(spark: SparkSession, source: str, campaign: int = 201712, config: ScoringConfig = PROSPECTIVE) -> DataFrame:
    """Priced contacts of a campaign with the default models."""
    return contact_economics(ScoringTables.load(spark, source), campaign, config)


def unpriced_contacts_job(spark: SparkSession, source: str, campaign: int = 201712, config: ScoringConfig = PROSPECTIVE) -> DataFrame:
    """Audience contacts dropped by pricing, with the reason."""
    return unpriced_contacts(ScoringTables.load(spark, source), campaign, config)


def profit_bands_job(
    spark: SparkSession, source: str, campaign: int = 201712, config: ScoringConfig = PROSPECTIVE, exact: bool = True
) -> DataFrame:
    """Profit bands over a prospective run."""
    priced = materialize(contact_economics(ScoringTables.load(spark, source), campaign, config))
    return add_profit_bands(priced, config.band_step, exact).select(
        "individual_original_skey", "organization_skey", "ac_product_skey", "present_value_future_profit", "pentile_number"
    )


def profit_bands_approx_job(spark: SparkSession, source: str, campaign: int = 201712) -> DataFrame:
    """Profit bands with approximate cut points."""
    return profit_bands_job(spark, source, campaign, PROSPECTIVE, exact=False)


def score_noncontributory_job(spark: SparkSession, source: str, campaign: int = 201712) -> DataFrame:
    """Fact rows of the non-contributory run."""
    return score_run(ScoringTables.load(spark, source), campaign, NONCONTRIBUTORY)


def score_prospective_job(spark: SparkSession, source: str, campaign: int = 201712) -> DataFrame:
    """Fact rows of the prospective run."""
    return score_run(ScoringTables.load(spark, source), campaign, PROSPECTIVE)


def lookup_key_check_job(spark: SparkSession, source: str, campaign: int = 201712, family: str = "ACC", as_of: str = "2016-08-05") -> DataFrame:
    """Lookup keys that would multiply or break scoring rows."""
    t = ScoringTables.load(spark, source)
    return lookup_key_check(t.products, t.models, t.segments, t.rates, campaign, family, as_of)
