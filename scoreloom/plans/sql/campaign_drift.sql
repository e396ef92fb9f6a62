WITH 
new_summary_facts AS (
  SELECT f.*, s.gains_segment_code, s.gains_segment_description
  FROM score_fact f JOIN (SELECT * FROM score_segment WHERE campaign_group = 201711) s ON f.score_segment_skey = s.score_segment_skey
),
new_summary_a AS (
  SELECT gains_segment_code, min(gains_segment_description) AS gains_segment_description,
    count(marketing_efficiency) AS n_me,
    count(auto_quality_score) AS n_aqm,
    count(model_calculation_number) AS n_score,
    count(average_annual_renewal_premium) AS n_aarp,
    count(total_annual_renewal_premium) AS n_tarp,
    count(potential_profit) AS n_pp,
    count(present_value_future_profit) AS n_pvfp,
    count(conversion_score) AS n_conversion,
    count(aum_score) AS n_aum,
    count(retention_score) AS n_retention,
    avg(marketing_efficiency) AS avg_me,
    avg(auto_quality_score) AS avg_aqm,
    avg(model_calculation_number) AS avg_score,
    avg(average_annual_renewal_premium) AS avg_aarp,
    avg(total_annual_renewal_premium) AS avg_tarp,
    avg(potential_profit) AS avg_pp,
    avg(present_value_future_profit) AS avg_pvfp,
    avg(conversion_score) AS avg_conversion,
    avg(aum_score) AS avg_aum,
    avg(retention_score) AS avg_retention,
    quantile_cont(CAST(trunc(marketing_efficiency * 100000000) AS BIGINT), 0.5) / 100000000 AS median_me,
    quantile_cont(CAST(trunc(auto_quality_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aqm,
    quantile_cont(CAST(trunc(model_calculation_number * 100000000) AS BIGINT), 0.5) / 100000000 AS median_score,
    quantile_cont(CAST(trunc(average_annual_renewal_premium * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aarp,
    quantile_cont(CAST(trunc(total_annual_renewal_premium * 100000000) AS BIGINT), 0.5) / 100000000 AS median_tarp,
    quantile_cont(CAST(trunc(potential_profit * 100000000) AS BIGINT), 0.5) / 100000000 AS median_pp,
    quantile_cont(CAST(trunc(present_value_future_profit * 100000000) AS BIGINT), 0.5) / 100000000 AS median_pvfp,
    quantile_cont(CAST(trunc(conversion_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_conversion,
    quantile_cont(CAST(trunc(aum_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aum,
    quantile_cont(CAST(trunc(retention_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_retention
  FROM new_summary_facts GROUP BY gains_segment_code
),
new_summary_b AS (
  SELECT f.gains_segment_code,
    count(e.eligage) AS n_age, avg(e.eligage) AS avg_age, quantile_cont(CAST(trunc(e.eligage) AS BIGINT), 0.5) AS median_age,
    count(e.numtotall24mo) AS n_counter, avg(e.numtotall24mo) AS avg_counter, quantile_cont(CAST(trunc(e.numtotall24mo) AS BIGINT), 0.5) AS median_counter
  FROM (SELECT * FROM scoring_extract WHERE campaign_group = 201711) e
  JOIN new_summary_facts f ON e.individual_original_skey = f.individual_original_skey AND e.organization_skey = f.organization_skey
  GROUP BY f.gains_segment_code
),
new_summary AS (
  SELECT a.*, b.n_age, b.avg_age, b.median_age, b.n_counter, b.avg_counter, b.median_counter, CAST(201711 AS INTEGER) AS campaign_group
  FROM new_summary_a a JOIN new_summary_b b ON a.gains_segment_code = b.gains_segment_code
),
old_summary_facts AS (
  SELECT f.*, s.gains_segment_code, s.gains_segment_description
  FROM score_fact f JOIN (SELECT * FROM score_segment WHERE campaign_group = 201710) s ON f.score_segment_skey = s.score_segment_skey
),
old_summary_a AS (
  SELECT gains_segment_code, min(gains_segment_description) AS gains_segment_description,
    count(marketing_efficiency) AS n_me,
    count(auto_quality_score) AS n_aqm,
    count(model_calculation_number) AS n_score,
    count(average_annual_renewal_premium) AS n_aarp,
    count(total_annual_renewal_premium) AS n_tarp,
    count(potential_profit) AS n_pp,
    count(present_value_future_profit) AS n_pvfp,
    count(conversion_score) AS n_conversion,
    count(aum_score) AS n_aum,
    count(retention_score) AS n_retention,
    avg(marketing_efficiency) AS avg_me,
    avg(auto_quality_score) AS avg_aqm,
    avg(model_calculation_number) AS avg_score,
    avg(average_annual_renewal_premium) AS avg_aarp,
    avg(total_annual_renewal_premium) AS avg_tarp,
    avg(potential_profit) AS avg_pp,
    avg(present_value_future_profit) AS avg_pvfp,
    avg(conversion_score) AS avg_conversion,
    avg(aum_score) AS avg_aum,
    avg(retention_score) AS avg_retention,
    quantile_cont(CAST(trunc(marketing_efficiency * 100000000) AS BIGINT), 0.5) / 100000000 AS median_me,
    quantile_cont(CAST(trunc(auto_quality_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aqm,
    quantile_cont(CAST(trunc(model_calculation_number * 100000000) AS BIGINT), 0.5) / 100000000 AS median_score,
    quantile_cont(CAST(trunc(average_annual_renewal_premium * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aarp,
    quantile_cont(CAST(trunc(total_annual_renewal_premium * 100000000) AS BIGINT), 0.5) / 100000000 AS median_tarp,
    quantile_cont(CAST(trunc(potential_profit * 100000000) AS BIGINT), 0.5) / 100000000 AS median_pp,
    quantile_cont(CAST(trunc(present_value_future_profit * 100000000) AS BIGINT), 0.5) / 100000000 AS median_pvfp,
    quantile_cont(CAST(trunc(conversion_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_conversion,
    quantile_cont(CAST(trunc(aum_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_aum,
    quantile_cont(CAST(trunc(retention_score * 100000000) AS BIGINT), 0.5) / 100000000 AS median_retention
  FROM old_summary_facts GROUP BY gains_segment_code
),
old_summary_b AS (
  SELECT f.gains_segment_code,
    count(e.eligage) AS n_age, avg(e.eligage) AS avg_age, quantile_cont(CAST(trunc(e.eligage) AS BIGINT), 0.5) AS median_age,
    count(e.numtotall24mo) AS n_counter, avg(e.numtotall24mo) AS avg_counter, quantile_cont(CAST(trunc(e.numtotall24mo) AS BIGINT), 0.5) AS median_counter
  FROM (SELECT * FROM scoring_extract WHERE campaign_group = 201710) e
  JOIN old_summary_facts f ON e.individual_original_skey = f.individual_original_skey AND e.organization_skey = f.organization_skey
  GROUP BY f.gains_segment_code
),
old_summary AS (
  SELECT a.*, b.n_age, b.avg_age, b.median_age, b.n_counter, b.avg_counter, b.median_counter, CAST(201710 AS INTEGER) AS campaign_group
  FROM old_summary_a a JOIN old_summary_b b ON a.gains_segment_code = b.gains_segment_code
)
SELECT *, CAST(size_flag + count_pct_chg_flag + avg_pct_chg_flag + median_pct_chg_flag AS INTEGER) AS total_flag FROM (
  SELECT *, CAST(CASE WHEN count > 100000 THEN 10 ELSE 0 END AS INTEGER) AS size_flag,
         CAST(CASE WHEN count_pct_chg > 0.02 THEN 1 ELSE 0 END AS INTEGER) AS count_pct_chg_flag,
         CAST(CASE WHEN avg_pct_chg > 0.02 THEN 1 ELSE 0 END AS INTEGER) AS avg_pct_chg_flag,
         CAST(CASE WHEN median_pct_chg > 0.02 THEN 1 ELSE 0 END AS INTEGER) AS median_pct_chg_flag
  FROM (
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'ME' AS variable, CAST(n.n_me AS BIGINT) AS count, CAST(o.n_me AS BIGINT) AS count_old,
         CAST(n.n_me - o.n_me AS DOUBLE) / NULLIF(CAST(o.n_me AS DOUBLE), 0) AS count_pct_chg,
         n.avg_me AS avg, o.avg_me AS avg_old, (n.avg_me - o.avg_me) / NULLIF(o.avg_me, 0) AS avg_pct_chg,
         n.median_me AS median, o.median_me AS median_old, (n.median_me - o.median_me) / NULLIF(o.median_me, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'AQM' AS variable, CAST(n.n_aqm AS BIGINT) AS count, CAST(o.n_aqm AS BIGINT) AS count_old,
         CAST(n.n_aqm - o.n_aqm AS DOUBLE) / NULLIF(CAST(o.n_aqm AS DOUBLE), 0) AS count_pct_chg,
         n.avg_aqm AS avg, o.avg_aqm AS avg_old, (n.avg_aqm - o.avg_aqm) / NULLIF(o.avg_aqm, 0) AS avg_pct_chg,
         n.median_aqm AS median, o.median_aqm AS median_old, (n.median_aqm - o.median_aqm) / NULLIF(o.median_aqm, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'Score' AS variable, CAST(n.n_score AS BIGINT) AS count, CAST(o.n_score AS BIGINT) AS count_old,
         CAST(n.n_score - o.n_score AS DOUBLE) / NULLIF(CAST(o.n_score AS DOUBLE), 0) AS count_pct_chg,
         n.avg_score AS avg, o.avg_score AS avg_old, (n.avg_score - o.avg_score) / NULLIF(o.avg_score, 0) AS avg_pct_chg,
         n.median_score AS median, o.median_score AS median_old, (n.median_score - o.median_score) / NULLIF(o.median_score, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'AARP' AS variable, CAST(n.n_aarp AS BIGINT) AS count, CAST(o.n_aarp AS BIGINT) AS count_old,
         CAST(n.n_aarp - o.n_aarp AS DOUBLE) / NULLIF(CAST(o.n_aarp AS DOUBLE), 0) AS count_pct_chg,
         n.avg_aarp AS avg, o.avg_aarp AS avg_old, (n.avg_aarp - o.avg_aarp) / NULLIF(o.avg_aarp, 0) AS avg_pct_chg,
         n.median_aarp AS median, o.median_aarp AS median_old, (n.median_aarp - o.median_aarp) / NULLIF(o.median_aarp, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'TARP' AS variable, CAST(n.n_tarp AS BIGINT) AS count, CAST(o.n_tarp AS BIGINT) AS count_old,
         CAST(n.n_tarp - o.n_tarp AS DOUBLE) / NULLIF(CAST(o.n_tarp AS DOUBLE), 0) AS count_pct_chg,
         n.avg_tarp AS avg, o.avg_tarp AS avg_old, (n.avg_tarp - o.avg_tarp) / NULLIF(o.avg_tarp, 0) AS avg_pct_chg,
         n.median_tarp AS median, o.median_tarp AS median_old, (n.median_tarp - o.median_tarp) / NULLIF(o.median_tarp, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'PP' AS variable, CAST(n.n_pp AS BIGINT) AS count, CAST(o.n_pp AS BIGINT) AS count_old,
         CAST(n.n_pp - o.n_pp AS DOUBLE) / NULLIF(CAST(o.n_aqm AS DOUBLE), 0) AS count_pct_chg,
         n.avg_pp AS avg, o.avg_pp AS avg_old, (n.avg_pp - o.avg_pp) / NULLIF(o.avg_pp, 0) AS avg_pct_chg,
         n.median_pp AS median, o.median_pp AS median_old, (n.median_pp - o.median_pp) / NULLIF(o.median_pp, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'PVFP' AS variable, CAST(n.n_pvfp AS BIGINT) AS count, CAST(o.n_pvfp AS BIGINT) AS count_old,
         CAST(n.n_pvfp - o.n_pvfp AS DOUBLE) / NULLIF(CAST(o.n_pvfp AS DOUBLE), 0) AS count_pct_chg,
         n.avg_pvfp AS avg, o.avg_pvfp AS avg_old, (n.avg_pvfp - o.avg_pvfp) / NULLIF(o.avg_pvfp, 0) AS avg_pct_chg,
         n.median_pvfp AS median, o.median_pvfp AS median_old, (n.median_pvfp - o.median_pvfp) / NULLIF(o.median_pvfp, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'Age' AS variable, CAST(n.n_age AS BIGINT) AS count, CAST(o.n_age AS BIGINT) AS count_old,
         CAST(n.n_age - o.n_age AS DOUBLE) / NULLIF(CAST(o.n_age AS DOUBLE), 0) AS count_pct_chg,
         n.avg_age AS avg, o.avg_age AS avg_old, (n.avg_age - o.avg_age) / NULLIF(o.avg_age, 0) AS avg_pct_chg,
         n.median_age AS median, o.median_age AS median_old, (n.median_age - o.median_age) / NULLIF(o.median_age, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'COUNTER' AS variable, CAST(n.n_counter AS BIGINT) AS count, CAST(o.n_counter AS BIGINT) AS count_old,
         CAST(n.n_counter - o.n_counter AS DOUBLE) / NULLIF(CAST(o.n_counter AS DOUBLE), 0) AS count_pct_chg,
         n.avg_counter AS avg, o.avg_counter AS avg_old, (n.avg_counter - o.avg_counter) / NULLIF(o.avg_counter, 0) AS avg_pct_chg,
         n.median_counter AS median, o.median_counter AS median_old, (n.median_counter - o.median_counter) / NULLIF(o.median_counter, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'Conversion' AS variable, CAST(n.n_conversion AS BIGINT) AS count, CAST(o.n_conversion AS BIGINT) AS count_old,
         CAST(n.n_conversion - o.n_conversion AS DOUBLE) / NULLIF(CAST(o.n_conversion AS DOUBLE), 0) AS count_pct_chg,
         n.avg_conversion AS avg, o.avg_conversion AS avg_old, (n.avg_conversion - o.avg_conversion) / NULLIF(o.avg_conversion, 0) AS avg_pct_chg,
         n.median_conversion AS median, o.median_conversion AS median_old, (n.median_conversion - o.median_conversion) / NULLIF(o.median_conversion, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'AUM' AS variable, CAST(n.n_aum AS BIGINT) AS count, CAST(o.n_aum AS BIGINT) AS count_old,
         CAST(n.n_aum - o.n_aum AS DOUBLE) / NULLIF(CAST(o.n_aum AS DOUBLE), 0) AS count_pct_chg,
         n.avg_aum AS avg, o.avg_aum AS avg_old, (n.avg_aum - o.avg_aum) / NULLIF(o.avg_aum, 0) AS avg_pct_chg,
         n.median_aum AS median, o.median_aum AS median_old, (n.median_aum - o.median_aum) / NULLIF(o.median_aum, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  UNION ALL
  SELECT n.gains_segment_code AS gains_segment_code,
         n.gains_segment_description AS gains_segment_description,
         'Retention' AS variable, CAST(n.n_retention AS BIGINT) AS count, CAST(o.n_retention AS BIGINT) AS count_old,
         CAST(n.n_retention - o.n_retention AS DOUBLE) / NULLIF(CAST(o.n_retention AS DOUBLE), 0) AS count_pct_chg,
         n.avg_retention AS avg, o.avg_retention AS avg_old, (n.avg_retention - o.avg_retention) / NULLIF(o.avg_retention, 0) AS avg_pct_chg,
         n.median_retention AS median, o.median_retention AS median_old, (n.median_retention - o.median_retention) / NULLIF(o.median_retention, 0) AS median_pct_chg
  FROM new_summary n INNER JOIN old_summary o ON n.gains_segment_code = o.gains_segment_code
  )
)
