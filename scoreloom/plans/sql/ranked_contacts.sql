WITH offers AS (
  SELECT * FROM score_fact
  WHERE present_value_future_profit > 0
    AND score_model_skey IN (SELECT score_model_skey FROM score_models WHERE campaign_group = 201711)
), best AS (
  SELECT * FROM offers
  QUALIFY row_number() OVER (
    PARTITION BY individual_original_skey
    ORDER BY present_value_future_profit DESC, marketing_cost NULLS LAST, organization_skey, ac_product_skey, score_segment_skey NULLS LAST) = 1
)
SELECT
  row_number() OVER w AS contact_rank, individual_original_skey, organization_skey, ac_product_skey, score_segment_skey,
  present_value_future_profit, marketing_cost,
  sum(coalesce(marketing_cost, 0)) OVER w AS cum_marketing_cost, sum(present_value_future_profit) OVER w AS cum_profit
FROM best
WINDOW w AS (ORDER BY present_value_future_profit DESC, individual_original_skey ROWS UNBOUNDED PRECEDING)
