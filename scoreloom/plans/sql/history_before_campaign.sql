WITH contacts AS (
  SELECT individual_original_skey, organization_skey, campaign_group, ac_product_skey, min(loaded_at) AS loaded,
    make_date(campaign_group // 100, campaign_group % 100, 1)::TIMESTAMP AS t
  FROM scoring_extract GROUP BY ALL
), answers AS (SELECT DISTINCT ON (response_id) * FROM campaign_responses),
people AS (SELECT DISTINCT individual_original_skey, campaign_group, t FROM contacts),
offers AS (
  SELECT p.individual_original_skey, p.campaign_group, count(*) AS prior_offers
  FROM people p JOIN contacts c ON c.individual_original_skey = p.individual_original_skey AND c.campaign_group < p.campaign_group AND c.loaded < p.t
  GROUP BY ALL
), told AS (
  SELECT p.individual_original_skey, p.campaign_group, count(*) AS prior_answers, sum(coalesce(annual_premium, 0)) AS prior_premium, max(responded_at) AS latest
  FROM people p JOIN answers a ON a.individual_original_skey = p.individual_original_skey AND a.responded_at < p.t
  GROUP BY ALL
)
SELECT c.individual_original_skey, c.organization_skey, c.campaign_group, c.ac_product_skey, coalesce(prior_offers, 0) AS prior_offers,
  coalesce(prior_answers, 0) AS prior_answers, coalesce(prior_premium, 0) AS prior_premium,
  floor((epoch_us(c.t) - epoch_us(latest)) / 86400000000)::INTEGER AS days_since_answer,
  CASE WHEN c.t + INTERVAL 150 DAY <= TIMESTAMP '2018-01-01' THEN (EXISTS (
    SELECT 1 FROM answers a WHERE a.individual_original_skey = c.individual_original_skey AND a.organization_skey = c.organization_skey
      AND a.ac_product_skey = c.ac_product_skey AND a.responded_at >= c.t AND a.responded_at <= c.t + INTERVAL 150 DAY))::INTEGER END AS answered
FROM contacts c LEFT JOIN offers USING (individual_original_skey, campaign_group) LEFT JOIN told USING (individual_original_skey, campaign_group)
