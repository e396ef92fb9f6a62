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
FROM reactor_readings GROUP BY site_id, year, reactor_number) WHERE resp_t0 IS NOT NULL AND resp_t7 IS NOT NULL AND resp_t14 IS NOT NULL AND resp_t21 IS NOT NULL AND resp_t28 IS NOT NULL AND resp_t35 IS NOT NULL)
SELECT 'resp_t0' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t0, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t0) >= 2 THEN CASE WHEN (regr_sxy(resp_t0, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t0) * regr_syy(resp_t0, resp_t0)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t0' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t0, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t7) >= 2 THEN regr_sxy(resp_t0, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t7) * regr_syy(resp_t0, resp_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t0' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t0, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t14) >= 2 THEN regr_sxy(resp_t0, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t14) * regr_syy(resp_t0, resp_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t0' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t0, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t21) >= 2 THEN regr_sxy(resp_t0, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t21) * regr_syy(resp_t0, resp_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t0' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t0, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t28) >= 2 THEN regr_sxy(resp_t0, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t28) * regr_syy(resp_t0, resp_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t0' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t0, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t0, resp_t35) >= 2 THEN regr_sxy(resp_t0, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t0, resp_t35) * regr_syy(resp_t0, resp_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t7, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t0) >= 2 THEN regr_sxy(resp_t7, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t0) * regr_syy(resp_t7, resp_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t7, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t7) >= 2 THEN CASE WHEN (regr_sxy(resp_t7, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t7) * regr_syy(resp_t7, resp_t7)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t7, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t14) >= 2 THEN regr_sxy(resp_t7, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t14) * regr_syy(resp_t7, resp_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t7, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t21) >= 2 THEN regr_sxy(resp_t7, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t21) * regr_syy(resp_t7, resp_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t7, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t28) >= 2 THEN regr_sxy(resp_t7, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t28) * regr_syy(resp_t7, resp_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t7' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t7, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t7, resp_t35) >= 2 THEN regr_sxy(resp_t7, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t7, resp_t35) * regr_syy(resp_t7, resp_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t14, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t0) >= 2 THEN regr_sxy(resp_t14, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t0) * regr_syy(resp_t14, resp_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t14, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t7) >= 2 THEN regr_sxy(resp_t14, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t7) * regr_syy(resp_t14, resp_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t14, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t14) >= 2 THEN CASE WHEN (regr_sxy(resp_t14, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t14) * regr_syy(resp_t14, resp_t14)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t14, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t21) >= 2 THEN regr_sxy(resp_t14, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t21) * regr_syy(resp_t14, resp_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t14, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t28) >= 2 THEN regr_sxy(resp_t14, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t28) * regr_syy(resp_t14, resp_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t14' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t14, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t14, resp_t35) >= 2 THEN regr_sxy(resp_t14, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t14, resp_t35) * regr_syy(resp_t14, resp_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t21, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t0) >= 2 THEN regr_sxy(resp_t21, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t0) * regr_syy(resp_t21, resp_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t21, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t7) >= 2 THEN regr_sxy(resp_t21, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t7) * regr_syy(resp_t21, resp_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t21, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t14) >= 2 THEN regr_sxy(resp_t21, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t14) * regr_syy(resp_t21, resp_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t21, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t21) >= 2 THEN CASE WHEN (regr_sxy(resp_t21, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t21) * regr_syy(resp_t21, resp_t21)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t21, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t28) >= 2 THEN regr_sxy(resp_t21, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t28) * regr_syy(resp_t21, resp_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t21' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t21, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t21, resp_t35) >= 2 THEN regr_sxy(resp_t21, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t21, resp_t35) * regr_syy(resp_t21, resp_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t28, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t0) >= 2 THEN regr_sxy(resp_t28, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t0) * regr_syy(resp_t28, resp_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t28, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t7) >= 2 THEN regr_sxy(resp_t28, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t7) * regr_syy(resp_t28, resp_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t28, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t14) >= 2 THEN regr_sxy(resp_t28, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t14) * regr_syy(resp_t28, resp_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t28, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t21) >= 2 THEN regr_sxy(resp_t28, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t21) * regr_syy(resp_t28, resp_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t28, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t28) >= 2 THEN CASE WHEN (regr_sxy(resp_t28, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t28) * regr_syy(resp_t28, resp_t28)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t28' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t28, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t28, resp_t35) >= 2 THEN regr_sxy(resp_t28, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t28, resp_t35) * regr_syy(resp_t28, resp_t35)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t0' AS var_y, CAST(regr_count(resp_t35, resp_t0) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t0) >= 2 THEN regr_sxy(resp_t35, resp_t0) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t0) * regr_syy(resp_t35, resp_t0)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t7' AS var_y, CAST(regr_count(resp_t35, resp_t7) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t7) >= 2 THEN regr_sxy(resp_t35, resp_t7) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t7) * regr_syy(resp_t35, resp_t7)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t14' AS var_y, CAST(regr_count(resp_t35, resp_t14) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t14) >= 2 THEN regr_sxy(resp_t35, resp_t14) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t14) * regr_syy(resp_t35, resp_t14)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t21' AS var_y, CAST(regr_count(resp_t35, resp_t21) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t21) >= 2 THEN regr_sxy(resp_t35, resp_t21) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t21) * regr_syy(resp_t35, resp_t21)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t28' AS var_y, CAST(regr_count(resp_t35, resp_t28) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t28) >= 2 THEN regr_sxy(resp_t35, resp_t28) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t28) * regr_syy(resp_t35, resp_t28)), 0) END AS DOUBLE) AS r FROM src
UNION ALL SELECT 'resp_t35' AS var_x, 'resp_t35' AS var_y, CAST(regr_count(resp_t35, resp_t35) AS BIGINT) AS n, CAST(CASE WHEN regr_count(resp_t35, resp_t35) >= 2 THEN CASE WHEN (regr_sxy(resp_t35, resp_t35) / NULLIF(sqrt(regr_sxx(resp_t35, resp_t35) * regr_syy(resp_t35, resp_t35)), 0)) IS NOT NULL THEN 1.0 END END AS DOUBLE) AS r FROM src
