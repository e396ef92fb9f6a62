WITH priced AS (
  SELECT f.*, s.gains_segment_code, s.variable_cost_pb FROM score_fact f JOIN score_segment s USING (score_segment_skey)
  WHERE model_score IS NOT NULL AND marketing_cost IS NOT NULL AND potential_profit IS NOT NULL
    AND present_value_future_profit IS NOT NULL AND variable_cost_pb IS NOT NULL AND total_annual_renewal_premium > 0
), offers AS (
  SELECT * FROM priced
  QUALIFY row_number() OVER (
    PARTITION BY score_model_skey, individual_original_skey, organization_skey, ac_product_skey
    ORDER BY present_value_future_profit DESC, marketing_cost, score_segment_skey) = 1
), answers AS (
  SELECT individual_original_skey, organization_skey, ac_product_skey, count(*) AS answers, sum(coalesce(annual_premium, 0)) AS sold_premium
  FROM (SELECT DISTINCT ON (response_id) * FROM campaign_responses) GROUP BY ALL
)
SELECT score_model_skey, gains_segment_code, any_value(campaign_group) AS campaign_group, any_value(model_id) AS model_id, count(*) AS contacts,
  sum(present_value_future_profit) AS promised_profit, sum(coalesce(answers, 0))::BIGINT AS answers, sum(coalesce(sold_premium, 0)) AS sold_premium,
  sum(coalesce(sold_premium, 0) * potential_profit / total_annual_renewal_premium
    - (marketing_cost + (coalesce(answers, 0) - model_score) * variable_cost_pb)) AS realized_profit
FROM offers LEFT JOIN answers USING (individual_original_skey, organization_skey, ac_product_skey)
LEFT JOIN (SELECT DISTINCT score_model_skey, campaign_group, model_id FROM score_models) USING (score_model_skey)
GROUP BY score_model_skey, gains_segment_code
