SELECT site_id, year, reactor_number, min(sand) AS sand, min(water) AS water,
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
FROM reactor_readings GROUP BY site_id, year, reactor_number
