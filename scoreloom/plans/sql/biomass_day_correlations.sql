WITH src AS (SELECT * FROM (SELECT site_id, year, reactor_number, min(sand) AS sand, min(water) AS water,
       max(CASE WHEN time = 0 THEN biomass END) AS biomass_t0,
       max(CASE WHEN time = 7 THEN biomass END) AS biomass_t7,
       max(CASE WHEN time = 14 THEN biomass END) AS biomass_t14,
       max(CASE WHEN time = 21 THEN biomass END) AS biomass_t21,
       max(CASE WHEN time = 28 THEN biomass END) AS biomass_t28,
       max(CASE WHEN time = 35 THEN biomass END) AS biomass_t35,
       max(CASE WHEN time = 42 THEN biomass END) AS biomass_t42,
       max(CASE WHEN time = 0 THEN respiration END) AS resp_t0,
       max(CASE WHEN time = 7 THEN respiration END) AS resp_t7,
       max(CASE WHEN time = 14 THEN respiration END) AS resp_t14,
       max(CASE WHEN time = 21 THEN respiration END) AS resp_t21,
       max(CASE WHEN time = 28 THEN respiration END) AS resp_t28,
       max(CASE WHEN time = 35 THEN respiration END) AS resp_t35,
       max(CASE WHEN time = 42 THEN respiration END) AS resp_t42
FROM reactor_readings GROUP BY site_id, year, reactor_number) WHERE TRUE)
SELECT 'biomass_t0' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t0, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t0) >= 2 THEN CASE WHEN (regr_sxy(biomass_t0, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t0) * regr_syy(biomass_t0, biomass_t0)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t0' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t0, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t7) >= 2 THEN regr_sxy(biomass_t0, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t7) * regr_syy(biomass_t0, biomass_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t0' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t0, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t14) >= 2 THEN regr_sxy(biomass_t0, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t14) * regr_syy(biomass_t0, biomass_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t0' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t0, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t21) >= 2 THEN regr_sxy(biomass_t0, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t21) * regr_syy(biomass_t0, biomass_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t0' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t0, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t28) >= 2 THEN regr_sxy(biomass_t0, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t28) * regr_syy(biomass_t0, biomass_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t0' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t0, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t0, biomass_t35) >= 2 THEN regr_sxy(biomass_t0, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t0, biomass_t35) * regr_syy(biomass_t0, biomass_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t7, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t0) >= 2 THEN regr_sxy(biomass_t7, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t0) * regr_syy(biomass_t7, biomass_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t7, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t7) >= 2 THEN CASE WHEN (regr_sxy(biomass_t7, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t7) * regr_syy(biomass_t7, biomass_t7)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t7, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t14) >= 2 THEN regr_sxy(biomass_t7, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t14) * regr_syy(biomass_t7, biomass_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t7, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t21) >= 2 THEN regr_sxy(biomass_t7, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t21) * regr_syy(biomass_t7, biomass_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t7, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t28) >= 2 THEN regr_sxy(biomass_t7, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t28) * regr_syy(biomass_t7, biomass_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t7' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t7, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t7, biomass_t35) >= 2 THEN regr_sxy(biomass_t7, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t7, biomass_t35) * regr_syy(biomass_t7, biomass_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t14, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t0) >= 2 THEN regr_sxy(biomass_t14, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t0) * regr_syy(biomass_t14, biomass_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t14, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t7) >= 2 THEN regr_sxy(biomass_t14, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t7) * regr_syy(biomass_t14, biomass_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t14, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t14) >= 2 THEN CASE WHEN (regr_sxy(biomass_t14, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t14) * regr_syy(biomass_t14, biomass_t14)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t14, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t21) >= 2 THEN regr_sxy(biomass_t14, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t21) * regr_syy(biomass_t14, biomass_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t14, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t28) >= 2 THEN regr_sxy(biomass_t14, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t28) * regr_syy(biomass_t14, biomass_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t14' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t14, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t14, biomass_t35) >= 2 THEN regr_sxy(biomass_t14, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t14, biomass_t35) * regr_syy(biomass_t14, biomass_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t21, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t0) >= 2 THEN regr_sxy(biomass_t21, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t0) * regr_syy(biomass_t21, biomass_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t21, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t7) >= 2 THEN regr_sxy(biomass_t21, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t7) * regr_syy(biomass_t21, biomass_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t21, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t14) >= 2 THEN regr_sxy(biomass_t21, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t14) * regr_syy(biomass_t21, biomass_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t21, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t21) >= 2 THEN CASE WHEN (regr_sxy(biomass_t21, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t21) * regr_syy(biomass_t21, biomass_t21)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t21, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t28) >= 2 THEN regr_sxy(biomass_t21, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t28) * regr_syy(biomass_t21, biomass_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t21' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t21, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t21, biomass_t35) >= 2 THEN regr_sxy(biomass_t21, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t21, biomass_t35) * regr_syy(biomass_t21, biomass_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t28, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t0) >= 2 THEN regr_sxy(biomass_t28, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t0) * regr_syy(biomass_t28, biomass_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t28, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t7) >= 2 THEN regr_sxy(biomass_t28, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t7) * regr_syy(biomass_t28, biomass_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t28, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t14) >= 2 THEN regr_sxy(biomass_t28, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t14) * regr_syy(biomass_t28, biomass_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t28, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t21) >= 2 THEN regr_sxy(biomass_t28, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t21) * regr_syy(biomass_t28, biomass_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t28, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t28) >= 2 THEN CASE WHEN (regr_sxy(biomass_t28, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t28) * regr_syy(biomass_t28, biomass_t28)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t28' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t28, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t28, biomass_t35) >= 2 THEN regr_sxy(biomass_t28, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t28, biomass_t35) * regr_syy(biomass_t28, biomass_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t0' AS var_y, CAST(regr_count(biomass_t35, biomass_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t0) >= 2 THEN regr_sxy(biomass_t35, biomass_t0) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t0) * regr_syy(biomass_t35, biomass_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t7' AS var_y, CAST(regr_count(biomass_t35, biomass_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t7) >= 2 THEN regr_sxy(biomass_t35, biomass_t7) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t7) * regr_syy(biomass_t35, biomass_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t14' AS var_y, CAST(regr_count(biomass_t35, biomass_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t14) >= 2 THEN regr_sxy(biomass_t35, biomass_t14) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t14) * regr_syy(biomass_t35, biomass_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t21' AS var_y, CAST(regr_count(biomass_t35, biomass_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t21) >= 2 THEN regr_sxy(biomass_t35, biomass_t21) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t21) * regr_syy(biomass_t35, biomass_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t28' AS var_y, CAST(regr_count(biomass_t35, biomass_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t28) >= 2 THEN regr_sxy(biomass_t35, biomass_t28) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t28) * regr_syy(biomass_t35, biomass_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'biomass_t35' AS var_x, 'biomass_t35' AS var_y, CAST(regr_count(biomass_t35, biomass_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(biomass_t35, biomass_t35) >= 2 THEN CASE WHEN (regr_sxy(biomass_t35, biomass_t35) / NULLIF(sqrt(regr_sxx(biomass_t35, biomass_t35) * regr_syy(biomass_t35, biomass_t35)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
