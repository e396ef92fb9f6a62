WITH keys AS (SELECT DISTINCT ac_product_skey, campaign_group, product_code FROM product_keys),
answers AS (
  SELECT campaign_group, product_code, coalesce(annual_premium, 0) AS premium,
    floor(date_diff('day', make_date(campaign_group // 100, campaign_group % 100, 1), responded_at::DATE) / 7)::INTEGER + 1 AS week
  FROM (SELECT DISTINCT ON (response_id) * FROM campaign_responses) JOIN keys USING (ac_product_skey)
), weeks AS (
  SELECT campaign_group, product_code, week, count(*) AS answers, sum(premium) AS premium FROM answers GROUP BY ALL
), people AS (
  SELECT campaign_group, product_code, count(*) AS contacts
  FROM (SELECT DISTINCT k.campaign_group, k.product_code, e.individual_original_skey, e.organization_skey, e.ac_product_skey
    FROM scoring_extract e JOIN keys k ON e.ac_product_skey = k.ac_product_skey) GROUP BY ALL
)
SELECT w.*, sum(answers) OVER upto AS cum_answers, sum(premium) OVER upto AS cum_premium, coalesce(contacts, 0) AS contacts,
  sum(answers) OVER upto / nullif(contacts, 0) AS cum_share
FROM weeks w LEFT JOIN people USING (campaign_group, product_code)
WINDOW upto AS (PARTITION BY w.campaign_group, w.product_code ORDER BY week)
