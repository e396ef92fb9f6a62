WITH audience AS (
  SELECT e.*, e.campaign_group = 201712 AS is_new FROM scoring_extract e
  WHERE campaign_group IN (201711, 201712) AND (campaign_group, ac_product_skey) IN (
    SELECT (campaign_group, ac_product_skey) FROM product_keys WHERE product_code IN ('CUS2', 'PRS2'))
), texts AS (
  SELECT attribute, is_new, v FROM audience UNPIVOT INCLUDE NULLS (v FOR attribute IN (
    aarp_prod_cd, ppf_prod_cd, gendermfu_extract, age_cat, automated_payment_flag, billtype, organizationppfsegment, income_range))
), numbers AS (
  SELECT attribute, is_new, v FROM (SELECT * REPLACE (tenure_months::DOUBLE AS tenure_months) FROM audience)
  UNPIVOT INCLUDE NULLS (v FOR attribute IN (eligage, numtotall24mo, tenure_months, quoted_premium))
), totals AS (
  SELECT attribute, count(v) FILTER (is_new) AS n_new, count(v) FILTER (NOT is_new) AS n_old,
    count(*) FILTER (is_new) AS all_new, count(*) FILTER (NOT is_new) AS all_old, bool_or(is_text) AS is_text
  FROM (SELECT attribute, is_new, v, true AS is_text FROM texts UNION ALL SELECT attribute, is_new, v::VARCHAR, false FROM numbers) GROUP BY attribute
), text_counts AS (
  SELECT attribute, v, count(*) FILTER (is_new) AS new, count(*) FILTER (NOT is_new) AS old FROM texts WHERE v IS NOT NULL GROUP BY ALL
), text_shift AS (
  SELECT attribute, sum(abs(new / nullif(n_new, 0) - old / nullif(n_old, 0))) / 2 AS shift, sum(new) FILTER (old = 0) AS unseen
  FROM text_counts JOIN totals USING (attribute) GROUP BY attribute
), number_counts AS (
  SELECT attribute, v, sum(count(*) FILTER (is_new)) OVER w AS new, sum(count(*) FILTER (NOT is_new)) OVER w AS old
  FROM numbers WHERE v IS NOT NULL GROUP BY attribute, v WINDOW w AS (PARTITION BY attribute ORDER BY v)
), number_shift AS (
  SELECT attribute, max(abs(new / nullif(n_new, 0) - old / nullif(n_old, 0))) AS shift, NULL AS unseen
  FROM number_counts JOIN totals USING (attribute) GROUP BY attribute
)
SELECT attribute, n_new, n_old, (all_new - n_new) / nullif(all_new, 0) AS null_share_new, (all_old - n_old) / nullif(all_old, 0) AS null_share_old,
  shift, CASE WHEN is_text THEN coalesce(unseen, 0)::BIGINT END AS unseen_new
FROM totals LEFT JOIN (FROM text_shift UNION ALL FROM number_shift) USING (attribute)
