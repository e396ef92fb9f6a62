"""Hand-worked pricing cases: premium 200, factor 1.5, special and standard cost tables."""

import datetime as dt

import pytest

from scoreloom.plans.scoring import NONCONTRIBUTORY, PROSPECTIVE, price_contacts

SPECIAL = 4500218
EXTRACT = (
    "individual_original_skey bigint, organization_skey bigint, ac_product_skey bigint, ppf_prod_cd string, "
    "gendermfu_extract string, automated_payment_flag string, billtype string, organizationppfsegment string, "
    "contract bigint, prob_score double, amount double"
)


def _tables(spark, config):
    # Made-up contacts, rates and costs for the worked cases.
    rows = [
        (1, 10, 7, "ACC10", "F", "Y", "DIRECT", "A", SPECIAL, 0.02, 200.0),
        (2, 10, 7, "ACC10", "F", "Y", "DIRECT", "A", 4500001, 0.02, 200.0),
        (3, 10, 7, "ACC10", "F", "Y", "DIRECT", "A", 4500001, 0.0, 200.0),
        (4, 10, 7, "ACC10", "F", "Y", "DIRECT", "A", None, 0.02, 200.0),
        (5, 10, 7, "ACC10", "U", "Y", "DIRECT", "A", 4500001, 0.02, 200.0),
    ]
    scored = spark.createDataFrame(rows, EXTRACT)
    rates = spark.createDataFrame(
        [("ACC10", "F", "Y", "DIRECT", "A", 1.5, "ACC", dt.date(2016, 1, 1)),
         ("ACC10", "F", "Y", "DIRECT", "A", 9.9, "ACC", dt.date(2017, 1, 1))],
        "product_code_lookup_ppf string, gendermfu_lookup_ppf string, automated_payment_flag string, ppf_general string, "
        "organizationppfsegment string, ppf_amount double, family string, effective_date date",
    )
    segs = spark.createDataFrame(
        [(101, 201712, "ACC", config.special_cost_code, "ACC10", 0.4, 0.0, 5.0),
         (102, 201712, "ACC", config.standard_cost_code, "ACC10", 0.6, 0.1, 10.0)],
        "score_segment_skey bigint, campaign_group int, family string, cost_code string, prod_code string, "
        "mktcost double, sa_cost_pm double, variable_cost_pb double",
    )
    return scored, rates, segs


@pytest.mark.parametrize("config", [PROSPECTIVE, NONCONTRIBUTORY])
def test_worked_cases(spark, config):
    scored, rates, segs = _tables(spark, config)
    got = {r["individual_original_skey"]: r for r in price_contacts(scored, rates, segs, 201712, config).collect()}
    assert set(got) == {1, 2, 3, 4}, "gender U has no factor, so contact 5 is dropped"
    s, t, z, n = got[1], got[2], got[3], got[4]
    assert s["score_segment_skey"] == 101 and t["score_segment_skey"] == 102
    assert s["total_annual_renewal_premium"] == pytest.approx(4)
    assert s["potential_profit"] == pytest.approx(6)
    assert s["marketing_cost"] == pytest.approx(0.5)
    assert s["present_value_future_profit"] == pytest.approx(5.5)
    assert s["marketing_efficiency"] == pytest.approx(0.916667, abs=1e-6)
    assert t["marketing_cost"] == pytest.approx(0.9) and t["marketing_efficiency"] == pytest.approx(0.85)
    assert z["marketing_cost"] == pytest.approx(0.7) and z["present_value_future_profit"] == pytest.approx(-0.7)
    assert z["marketing_efficiency"] is None
    for col in ["score_segment_skey", "potential_profit", "marketing_cost", "present_value_future_profit", "marketing_efficiency"]:
        assert n[col] is None
    if config.premium_needs_contract:
        assert n["total_annual_renewal_premium"] is None and n["average_annual_renewal_premium"] is None
    else:
        assert n["total_annual_renewal_premium"] == pytest.approx(4)


def test_duplicate_cost_rows_multiply(spark):
    scored, rates, segs = _tables(spark, PROSPECTIVE)
    doubled = segs.unionByName(segs.where("cost_code = '428'"))
    got = price_contacts(scored, rates, doubled, 201712, PROSPECTIVE).where("individual_original_skey = 2").count()
    assert got == 2
