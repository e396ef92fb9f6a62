SELECT CAST(site_id AS BIGINT) AS site_id, CAST(year AS INTEGER) AS year, CAST(reactor_number AS INTEGER) AS reactor_number,
       CAST(time AS INTEGER) AS time, count(*) AS n_rows
FROM reactor_readings
GROUP BY site_id, year, reactor_number, time
HAVING count(*) > 1
