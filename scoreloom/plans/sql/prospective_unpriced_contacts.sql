WITH 
audience AS (
  SELECT * FROM scoring_extract
  WHERE campaign_group = 201712
    AND ac_product_skey IN (SELECT ac_product_skey FROM product_keys WHERE campaign_group = 201712 AND product_code IN ('CUS2', 'PRS2'))
),
factors AS (
  SELECT * FROM (
    SELECT DISTINCT product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment, ppf_amount, effective_date
    FROM profit_factors WHERE family = 'ACC' AND effective_date <= DATE '2016-08-05'
  ) QUALIFY effective_date = max(effective_date) OVER (PARTITION BY product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment)
),
special AS (SELECT prod_code, score_segment_skey, mktcost, sa_cost_pm, variable_cost_pb FROM score_segment WHERE cost_code = '430' AND family = 'ACC' AND campaign_group = 201712),
standard AS (SELECT prod_code, score_segment_skey, mktcost, sa_cost_pm, variable_cost_pb FROM score_segment WHERE cost_code = '428' AND family = 'ACC' AND campaign_group = 201712),
joined AS (
  SELECT a.individual_original_skey, a.organization_skey, a.ac_product_skey, a.contract,
         1.0 / (1.0 + exp(3.0 - 0.1 * coalesce(a.numtotall24mo, 0.0))) AS p,
         a.quoted_premium AS amount, pf.ppf_amount,
         s.score_segment_skey AS s_seg, s.mktcost AS s_mk, s.sa_cost_pm AS s_sa, s.variable_cost_pb AS s_var,
         t.score_segment_skey AS t_seg, t.mktcost AS t_mk, t.sa_cost_pm AS t_sa, t.variable_cost_pb AS t_var
  FROM audience a
  JOIN factors pf ON a.ppf_prod_cd = pf.product_code_lookup_ppf AND a.gendermfu_extract = pf.gendermfu_lookup_ppf AND a.automated_payment_flag = pf.automated_payment_flag AND a.billtype = pf.ppf_general AND a.organizationppfsegment = pf.organizationppfsegment
  JOIN special s ON a.ppf_prod_cd = s.prod_code
  JOIN standard t ON a.ppf_prod_cd = t.prod_code
),
priced AS (
  SELECT individual_original_skey, organization_skey, ac_product_skey, contract,
         CASE WHEN contract = 4500218 THEN s_seg WHEN contract <> 4500218 THEN t_seg END AS score_segment_skey,
         p AS prob_score,
         amount AS average_annual_renewal_premium,
         p * (amount) AS total_annual_renewal_premium,
         CASE WHEN contract IS NOT NULL THEN (p * amount) * ppf_amount END AS potential_profit,
         CASE WHEN contract = 4500218 THEN s_mk + s_sa + p * s_var WHEN contract <> 4500218 THEN t_mk + t_sa + p * t_var END AS marketing_cost
  FROM joined
),
economics AS (
  SELECT *, potential_profit - marketing_cost AS present_value_future_profit,
         (potential_profit - marketing_cost) / NULLIF((potential_profit - marketing_cost) + marketing_cost, 0) AS marketing_efficiency
  FROM priced
)
SELECT a.individual_original_skey, a.organization_skey, a.ac_product_skey, a.ppf_prod_cd, a.gendermfu_extract, a.billtype,
       CASE WHEN NOT EXISTS (SELECT 1 FROM factors f WHERE a.ppf_prod_cd = f.product_code_lookup_ppf AND a.gendermfu_extract = f.gendermfu_lookup_ppf AND a.automated_payment_flag = f.automated_payment_flag AND a.billtype = f.ppf_general AND a.organizationppfsegment = f.organizationppfsegment) THEN 'no_profit_factor' ELSE 'no_cost_row' END AS reason
FROM audience a
WHERE NOT EXISTS (SELECT 1 FROM factors f WHERE a.ppf_prod_cd = f.product_code_lookup_ppf AND a.gendermfu_extract = f.gendermfu_lookup_ppf AND a.automated_payment_flag = f.automated_payment_flag AND a.billtype = f.ppf_general AND a.organizationppfsegment = f.organizationppfsegment)
   OR NOT EXISTS (SELECT 1 FROM special s WHERE s.prod_code = a.ppf_prod_cd)
   OR NOT EXISTS (SELECT 1 FROM standard t WHERE t.prod_code = a.ppf_prod_cd)
