WITH cells AS (SELECT * FROM (VALUES ('PZS'), ('GWS'), ('RWS')) s(sand), (VALUES ('GW'), ('AGW'), ('ARW'), ('RW')) w(water)),
years AS (SELECT DISTINCT year FROM reactor_readings),
counts AS (
  SELECT year, sand, water, count(DISTINCT site_id) AS n_sites, count(DISTINCT (site_id, reactor_number)) AS n_reactors,
         count(*) AS n_readings, count(biomass) AS n_biomass
  FROM reactor_readings WHERE sand IN ('PZS', 'GWS', 'RWS') AND water IN ('GW', 'AGW', 'ARW', 'RW')
  GROUP BY year, sand, water
)
SELECT y.year, c.sand, c.water, CAST(coalesce(n_sites, 0) AS BIGINT) AS n_sites, CAST(coalesce(n_reactors, 0) AS BIGINT) AS n_reactors,
       CAST(coalesce(n_readings, 0) AS BIGINT) AS n_readings, CAST(coalesce(n_biomass, 0) AS BIGINT) AS n_biomass
FROM years y CROSS JOIN cells c LEFT JOIN counts k ON k.year = y.year AND k.sand = c.sand AND k.water = c.water
