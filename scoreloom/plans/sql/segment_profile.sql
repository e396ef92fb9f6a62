WITH 
summary_facts AS (
  SELECT f.*, s.gains_segment_code, s.gains_segment_description
  FROM score_fact f JOIN (SELECT * FROM score_segment WHERE campaign_group = 201711) s ON f.score_segment_skey = s.score_segment_skey
),
summary_a AS (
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
  FROM summary_facts GROUP BY gains_segment_code
),
summary_b AS (
  SELECT f.gains_segment_code,
    count(e.eligage) AS n_age, avg(e.eligage) AS avg_age, quantile_cont(CAST(trunc(e.eligage) AS BIGINT), 0.5) AS median_age,
    count(e.numtotall24mo) AS n_counter, avg(e.numtotall24mo) AS avg_counter, quantile_cont(CAST(trunc(e.numtotall24mo) AS BIGINT), 0.5) AS median_counter
  FROM (SELECT * FROM scoring_extract WHERE campaign_group = 201711) e
  JOIN summary_facts f ON e.individual_original_skey = f.individual_original_skey AND e.organization_skey = f.organization_skey
  GROUP BY f.gains_segment_code
),
summary AS (
  SELECT a.*, b.n_age, b.avg_age, b.median_age, b.n_counter, b.avg_counter, b.median_counter, CAST(201711 AS INTEGER) AS campaign_group
  FROM summary_a a JOIN summary_b b ON a.gains_segment_code = b.gains_segment_code
)
SELECT * FROM summary
