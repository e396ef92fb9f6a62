SELECT * FROM reactor_readings
WHERE NOT coalesce(sand IN ('PZS', 'GWS', 'RWS') AND water IN ('GW', 'AGW', 'ARW', 'RW'), FALSE)
