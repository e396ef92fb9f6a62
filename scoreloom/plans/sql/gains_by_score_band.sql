WITH contacts AS (
  SELECT score_model_skey, individual_original_skey, organization_skey, ac_product_skey, max(model_score) AS score
  FROM score_fact WHERE model_score IS NOT NULL GROUP BY ALL
), sorted AS (
  SELECT score_model_skey, list(score ORDER BY score) AS s, count(*) - 1 AS last FROM contacts GROUP BY ALL
), cuts AS ( -- positions in whole numbers, so that a cut that falls on a score is that score
  SELECT score_model_skey, [CASE WHEN last * k % 20 = 0 THEN s[last * k // 20 + 1]
    ELSE s[last * k // 20 + 1] + (last * k % 20) / 20 * (s[last * k // 20 + 2] - s[last * k // 20 + 1]) END FOR k IN range(1, 20)] AS cuts
  FROM sorted
), answers AS (
  SELECT individual_original_skey, organization_skey, ac_product_skey, sum(coalesce(annual_premium, 0)) AS premium
  FROM (SELECT DISTINCT ON (response_id) * FROM campaign_responses) GROUP BY ALL
), bands AS (
  SELECT score_model_skey, 1 + len(list_filter(cuts, lambda c: c > score)) AS band, count(*) AS contacts, sum(score) AS expected_responses,
    count(premium) AS responses, coalesce(sum(premium), 0) AS premium
  FROM contacts JOIN cuts USING (score_model_skey) LEFT JOIN answers USING (individual_original_skey, organization_skey, ac_product_skey)
  GROUP BY ALL
), sums AS (
  SELECT *, sum(contacts) OVER upto AS cum_contacts, sum(responses) OVER upto AS cum_responses,
    sum(contacts) OVER run AS all_contacts, sum(responses) OVER run AS all_responses
  FROM bands WINDOW run AS (PARTITION BY score_model_skey), upto AS (PARTITION BY score_model_skey ORDER BY band)
)
SELECT score_model_skey, campaign_group, model_id, band, contacts, expected_responses, responses, responses / contacts AS response_rate, premium,
  cum_contacts::BIGINT AS cum_contacts, cum_responses::BIGINT AS cum_responses,
  cum_responses / nullif(all_responses, 0) AS captured_share,
  (cum_responses / cum_contacts) / nullif(all_responses / all_contacts, 0) AS lift
FROM sums LEFT JOIN (SELECT DISTINCT score_model_skey, campaign_group, model_id FROM score_models) USING (score_model_skey)
