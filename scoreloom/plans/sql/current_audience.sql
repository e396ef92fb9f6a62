WITH versions AS (SELECT DISTINCT * FROM scoring_extract)
SELECT *, count(*) OVER contact AS n_versions, min(loaded_at) OVER contact AS first_loaded_at
FROM versions
WINDOW contact AS (PARTITION BY individual_original_skey, organization_skey, campaign_group, ac_product_skey)
QUALIFY row_number() OVER (
  PARTITION BY individual_original_skey, organization_skey, campaign_group, ac_product_skey
  ORDER BY loaded_at DESC, aarp_prod_cd NULLS LAST, ppf_prod_cd NULLS LAST, gendermfu_extract NULLS LAST, age_cat NULLS LAST,
    automated_payment_flag NULLS LAST, billtype NULLS LAST, organizationppfsegment NULLS LAST, income_range NULLS LAST, contract NULLS LAST,
    eligage NULLS LAST, numtotall24mo NULLS LAST, tenure_months NULLS LAST, quoted_premium NULLS LAST, organization_name NULLS LAST) = 1
