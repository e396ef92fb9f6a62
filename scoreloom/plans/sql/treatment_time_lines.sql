SELECT response, sand, water, CAST(regr_count(y, time) AS BIGINT) AS n,
       CASE WHEN regr_count(y, time) >= 2 AND regr_sxx(y, time) > 0 THEN regr_slope(y, time) END AS slope,
       CASE WHEN regr_count(y, time) >= 2 AND regr_sxx(y, time) > 0 THEN regr_intercept(y, time) END AS intercept
FROM (SELECT 'biomass' AS response, sand, water, time, biomass AS y FROM reactor_readings
      UNION ALL SELECT 'respiration', sand, water, time, respiration FROM reactor_readings)
GROUP BY response, sand, water
