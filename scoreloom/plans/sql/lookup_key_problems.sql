WITH factors AS (
  SELECT * FROM (
    SELECT DISTINCT product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment, ppf_amount, effective_date
    FROM profit_factors WHERE family = 'ACC' AND effective_date <= DATE '2016-08-05'
  ) QUALIFY effective_date = max(effective_date) OVER (PARTITION BY product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment)
)
SELECT * FROM (
  SELECT 'product_keys' AS lookup, CAST(campaign_group AS VARCHAR) || '|' || coalesce(product_code, '') AS key_text, CAST(count(DISTINCT ac_product_skey) AS BIGINT) AS n_rows
  FROM product_keys WHERE campaign_group = 201712 GROUP BY campaign_group, product_code
  UNION ALL
  SELECT 'score_models', CAST(campaign_group AS VARCHAR) || '|' || coalesce(CAST(model_id AS VARCHAR), ''), CAST(count(DISTINCT score_model_skey) AS BIGINT)
  FROM score_models WHERE campaign_group = 201712 GROUP BY campaign_group, model_id
  UNION ALL
  SELECT 'marketing_costs', coalesce(cost_code, '') || '|' || coalesce(prod_code, ''), CAST(count(*) AS BIGINT)
  FROM score_segment WHERE campaign_group = 201712 AND family = 'ACC' GROUP BY cost_code, prod_code
  UNION ALL
  SELECT 'profit_factors', coalesce(CAST(product_code_lookup_ppf AS VARCHAR), '') || '|' || coalesce(CAST(gendermfu_lookup_ppf AS VARCHAR), '') || '|' || coalesce(CAST(automated_payment_flag AS VARCHAR), '') || '|' || coalesce(CAST(ppf_general AS VARCHAR), '') || '|' || coalesce(CAST(organizationppfsegment AS VARCHAR), ''), CAST(count(*) AS BIGINT) FROM factors GROUP BY product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment
) WHERE n_rows > 1
