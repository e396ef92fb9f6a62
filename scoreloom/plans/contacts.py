"""Planning a campaign's contacts: whom to mail within a budget, and whether the audience has shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.execution import bounded_broadcast
from scoreloom.operators.ranking import running_totals
from scoreloom.plans.scoring import PROSPECTIVE, campaign_audience
from scoreloom.sources.tables import load_table

TEXT_ATTRIBUTES = (
    "aarp_prod_cd", "ppf_prod_cd", "gendermfu_extract", "age_cat", "automated_payment_flag", "billtype", "organizationppfsegment", "income_range",
)
NUMBER_ATTRIBUTES = ("eligage", "numtotall24mo", "tenure_months", "quoted_premium")


def contact_plan(fact: DataFrame, models: DataFrame, campaign: int) -> DataFrame:
    """Everyone whom contacting in ``campaign`` pays, best first, with running cost and profit.

    Each person appears with the most profitable of their scored offers; ties go to the
    lowest cost, then to the lowest organization, product and segment key, NULL last.
    Cut the list at any rank to stay within a budget.  Repeated fact rows change nothing.
    """
    runs = models.where(F.col("campaign_group") == campaign).select("score_model_skey").distinct()
    profit = F.col("present_value_future_profit")
    offers = fact.where((profit > 0) & ~F.isnan(profit)).join(bounded_broadcast(runs), "score_model_skey", "left_semi")
    best = F.min(F.struct(
        (-profit).alias("loss"), F.col("marketing_cost").isNull(), "marketing_cost", "organization_skey", "ac_product_skey",
        F.col("score_segment_skey").isNull(), "score_segment_skey")).alias("_offer")
    people = offers.groupBy("individual_original_skey").agg(best).select(
        "individual_original_skey", "_offer.organization_skey", "_offer.ac_product_skey", "_offer.score_segment_skey",
        (-F.col("_offer.loss")).alias("present_value_future_profit"), "_offer.marketing_cost")
    order = [-F.col("present_value_future_profit"), F.col("individual_original_skey")]
    sums = {"cum_marketing_cost": F.col("marketing_cost"), "cum_profit": F.col("present_value_future_profit")}
    return running_totals(people, order, sums, rank="contact_rank").select("contact_rank", *people.columns, *sums)


def _attribute_counts(sides: DataFrame, attributes: tuple[str, ...], kind: str) -> DataFrame:
    """Rows of the new and the old audience per attribute and value."""
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast(kind).alias("value")) for a in attributes])
    return sides.select("_new", F.inline(entries)).where("value is not null").groupBy("attribute", "value").agg(
        F.count_if("_new").alias("new"), F.count_if(~F.col("_new")).alias("old"))


def audience_shift(new: DataFrame, old: DataFrame) -> DataFrame:
    """How far each attribute of two audiences differs: 0 for the same distribution, 1 for nothing in common.

    Text attributes are compared by the shares of their values, numbers by the largest gap
    between the shares of rows up to any value.  One row per attribute, with the filled
    values and missing shares of both sides, and the new rows whose text the old side never has.
    """
    columns = TEXT_ATTRIBUTES + NUMBER_ATTRIBUTES
    sides = new.select(*columns, F.lit(True).alias("_new")).unionByName(old.select(*columns, F.lit(False).alias("_new")))
    filled = lambda a, side: F.count_if(F.col(a).isNotNull() & side)
    is_new, is_old = F.col("_new"), ~F.col("_new")
    totals = sides.agg(
        F.count_if(is_new).alias("_all_new"), F.count_if(is_old).alias("_all_old"),
        *[F.struct(F.lit(a).alias("attribute"), filled(a, is_new).alias("n_new"), filled(a, is_old).alias("n_old")).alias(a) for a in columns])
    totals = totals.select("_all_new", "_all_old", F.inline(F.array(*columns)))

    texts = _attribute_counts(sides, TEXT_ATTRIBUTES, "string").join(F.broadcast(totals), "attribute")
    gap = F.abs(F.try_divide("new", "n_new") - F.try_divide("old", "n_old"))
    texts = texts.groupBy("attribute").agg((F.sum(gap) / 2).alias("shift"), F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new"))), F.lit(0)).alias("unseen_new"))
    numbers = running_totals(
        _attribute_counts(sides, NUMBER_ATTRIBUTES, "double"), [F.col("value")], {"upto_new": F.col("new"), "upto_old": F.col("old")}, within=["attribute"])
    gap = F.abs(F.try_divide("upto_new", "n_new") - F.try_divide("upto_old", "n_old"))
    numbers = numbers.join(F.broadcast(totals), "attribute").groupBy("attribute").agg(F.max(gap).alias("shift"), F.lit(None).cast("long").alias("unseen_new"))

    missing = lambda side: F.try_divide(F.col(f"_all_{side}") - F.col(f"n_{side}"), F.col(f"_all_{side}")).alias(f"null_share_{side}")
    unseen = F.when(F.col("attribute").isin(*TEXT_ATTRIBUTES), F.coalesce("unseen_new", F.lit(0))).alias("unseen_new")
    return totals.join(texts.unionByName(numbers), "attribute", "left").select("attribute", "n_new", "n_old", missing("new"), missing("old"), "shift", unseen)


def contact_plan_job(spark: SparkSession, source: str, campaign: int = 201711) -> DataFrame:
    """The ranked contact list of one scored campaign."""
    return contact_plan(load_table(spark, source, "score_fact"), load_table(spark, source, "score_models"), campaign)


def audience_shift_job(spark: SparkSession, source: str, new: int = 201712, old: int = 201711) -> DataFrame:
    """Shift of the prospective audience between two campaigns."""
    extract, products = load_table(spark, source, "scoring_extract"), load_table(spark, source, "product_keys")
    return audience_shift(*(campaign_audience(extract, products, c, PROSPECTIVE.product_codes) for c in (new, old)))
