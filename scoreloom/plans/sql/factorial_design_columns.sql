SELECT site_id, year, reactor_number, time, biomass, respiration,
       1.0 AS intercept,
       CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'GWS' THEN 1.0 ELSE 0.0 END END AS sand_gws,
       CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'RWS' THEN 1.0 ELSE 0.0 END END AS sand_rws,
       CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'AGW' THEN 1.0 ELSE 0.0 END END AS water_agw,
       CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'ARW' THEN 1.0 ELSE 0.0 END END AS water_arw,
       CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'RW' THEN 1.0 ELSE 0.0 END END AS water_rw,
       CASE WHEN year IN (2014, 2015) THEN CASE WHEN year = 2015 THEN 1.0 ELSE 0.0 END END AS year_2015,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'GWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'AGW' THEN 1.0 ELSE 0.0 END END) AS sand_gws_x_water_agw,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'GWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'ARW' THEN 1.0 ELSE 0.0 END END) AS sand_gws_x_water_arw,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'GWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'RW' THEN 1.0 ELSE 0.0 END END) AS sand_gws_x_water_rw,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'RWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'AGW' THEN 1.0 ELSE 0.0 END END) AS sand_rws_x_water_agw,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'RWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'ARW' THEN 1.0 ELSE 0.0 END END) AS sand_rws_x_water_arw,
       (CASE WHEN sand IN ('PZS', 'GWS', 'RWS') THEN CASE WHEN sand = 'RWS' THEN 1.0 ELSE 0.0 END END) * (CASE WHEN water IN ('GW', 'AGW', 'ARW', 'RW') THEN CASE WHEN water = 'RW' THEN 1.0 ELSE 0.0 END END) AS sand_rws_x_water_rw
FROM reactor_readings
