SELECT year, sand, water, time, count(biomass) AS n_biomass, avg(biomass) AS mean_biomass, count(respiration) AS n_respiration, avg(respiration) AS mean_respiration FROM reactor_readings GROUP BY year, sand, water, time
