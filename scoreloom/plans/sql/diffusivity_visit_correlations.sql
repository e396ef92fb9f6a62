WITH src AS (SELECT * FROM (SELECT * FROM cohort_subjects) WHERE TRUE)
SELECT 'v1_md_fx' AS var_x, 'v1_md_fx' AS var_y, CAST(regr_count(v1_md_fx, v1_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v1_md_fx, v1_md_fx) >= 2 THEN CASE WHEN (regr_sxy(v1_md_fx, v1_md_fx) / NULLIF(sqrt(regr_sxx(v1_md_fx, v1_md_fx) * regr_syy(v1_md_fx, v1_md_fx)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v1_md_fx' AS var_x, 'v2_md_fx' AS var_y, CAST(regr_count(v1_md_fx, v2_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v1_md_fx, v2_md_fx) >= 2 THEN regr_sxy(v1_md_fx, v2_md_fx) / NULLIF(sqrt(regr_sxx(v1_md_fx, v2_md_fx) * regr_syy(v1_md_fx, v2_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v1_md_fx' AS var_x, 'v3_md_fx' AS var_y, CAST(regr_count(v1_md_fx, v3_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v1_md_fx, v3_md_fx) >= 2 THEN regr_sxy(v1_md_fx, v3_md_fx) / NULLIF(sqrt(regr_sxx(v1_md_fx, v3_md_fx) * regr_syy(v1_md_fx, v3_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v1_md_fx' AS var_x, 'v4_md_fx' AS var_y, CAST(regr_count(v1_md_fx, v4_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v1_md_fx, v4_md_fx) >= 2 THEN regr_sxy(v1_md_fx, v4_md_fx) / NULLIF(sqrt(regr_sxx(v1_md_fx, v4_md_fx) * regr_syy(v1_md_fx, v4_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v2_md_fx' AS var_x, 'v1_md_fx' AS var_y, CAST(regr_count(v2_md_fx, v1_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v2_md_fx, v1_md_fx) >= 2 THEN regr_sxy(v2_md_fx, v1_md_fx) / NULLIF(sqrt(regr_sxx(v2_md_fx, v1_md_fx) * regr_syy(v2_md_fx, v1_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v2_md_fx' AS var_x, 'v2_md_fx' AS var_y, CAST(regr_count(v2_md_fx, v2_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v2_md_fx, v2_md_fx) >= 2 THEN CASE WHEN (regr_sxy(v2_md_fx, v2_md_fx) / NULLIF(sqrt(regr_sxx(v2_md_fx, v2_md_fx) * regr_syy(v2_md_fx, v2_md_fx)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v2_md_fx' AS var_x, 'v3_md_fx' AS var_y, CAST(regr_count(v2_md_fx, v3_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v2_md_fx, v3_md_fx) >= 2 THEN regr_sxy(v2_md_fx, v3_md_fx) / NULLIF(sqrt(regr_sxx(v2_md_fx, v3_md_fx) * regr_syy(v2_md_fx, v3_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v2_md_fx' AS var_x, 'v4_md_fx' AS var_y, CAST(regr_count(v2_md_fx, v4_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v2_md_fx, v4_md_fx) >= 2 THEN regr_sxy(v2_md_fx, v4_md_fx) / NULLIF(sqrt(regr_sxx(v2_md_fx, v4_md_fx) * regr_syy(v2_md_fx, v4_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v3_md_fx' AS var_x, 'v1_md_fx' AS var_y, CAST(regr_count(v3_md_fx, v1_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v3_md_fx, v1_md_fx) >= 2 THEN regr_sxy(v3_md_fx, v1_md_fx) / NULLIF(sqrt(regr_sxx(v3_md_fx, v1_md_fx) * regr_syy(v3_md_fx, v1_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v3_md_fx' AS var_x, 'v2_md_fx' AS var_y, CAST(regr_count(v3_md_fx, v2_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v3_md_fx, v2_md_fx) >= 2 THEN regr_sxy(v3_md_fx, v2_md_fx) / NULLIF(sqrt(regr_sxx(v3_md_fx, v2_md_fx) * regr_syy(v3_md_fx, v2_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v3_md_fx' AS var_x, 'v3_md_fx' AS var_y, CAST(regr_count(v3_md_fx, v3_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v3_md_fx, v3_md_fx) >= 2 THEN CASE WHEN (regr_sxy(v3_md_fx, v3_md_fx) / NULLIF(sqrt(regr_sxx(v3_md_fx, v3_md_fx) * regr_syy(v3_md_fx, v3_md_fx)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v3_md_fx' AS var_x, 'v4_md_fx' AS var_y, CAST(regr_count(v3_md_fx, v4_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v3_md_fx, v4_md_fx) >= 2 THEN regr_sxy(v3_md_fx, v4_md_fx) / NULLIF(sqrt(regr_sxx(v3_md_fx, v4_md_fx) * regr_syy(v3_md_fx, v4_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v4_md_fx' AS var_x, 'v1_md_fx' AS var_y, CAST(regr_count(v4_md_fx, v1_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v4_md_fx, v1_md_fx) >= 2 THEN regr_sxy(v4_md_fx, v1_md_fx) / NULLIF(sqrt(regr_sxx(v4_md_fx, v1_md_fx) * regr_syy(v4_md_fx, v1_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v4_md_fx' AS var_x, 'v2_md_fx' AS var_y, CAST(regr_count(v4_md_fx, v2_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v4_md_fx, v2_md_fx) >= 2 THEN regr_sxy(v4_md_fx, v2_md_fx) / NULLIF(sqrt(regr_sxx(v4_md_fx, v2_md_fx) * regr_syy(v4_md_fx, v2_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v4_md_fx' AS var_x, 'v3_md_fx' AS var_y, CAST(regr_count(v4_md_fx, v3_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v4_md_fx, v3_md_fx) >= 2 THEN regr_sxy(v4_md_fx, v3_md_fx) / NULLIF(sqrt(regr_sxx(v4_md_fx, v3_md_fx) * regr_syy(v4_md_fx, v3_md_fx)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'v4_md_fx' AS var_x, 'v4_md_fx' AS var_y, CAST(regr_count(v4_md_fx, v4_md_fx) AS BIGINT) AS n, CAST(CASE WHEN regr_count(v4_md_fx, v4_md_fx) >= 2 THEN CASE WHEN (regr_sxy(v4_md_fx, v4_md_fx) / NULLIF(sqrt(regr_sxx(v4_md_fx, v4_md_fx) * regr_syy(v4_md_fx, v4_md_fx)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
