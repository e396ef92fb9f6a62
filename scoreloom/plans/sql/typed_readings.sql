SELECT CAST(site_id AS BIGINT) AS site_id, CAST(year AS INTEGER) AS year, CAST(reactor_number AS INTEGER) AS reactor_number, CAST(time AS INTEGER) AS time, CAST(sand AS VARCHAR) AS sand, CAST(water AS VARCHAR) AS water, CAST(biomass AS DOUBLE) AS biomass, CAST(respiration AS DOUBLE) AS respiration FROM reactor_readings
