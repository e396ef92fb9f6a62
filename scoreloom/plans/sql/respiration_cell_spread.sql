SELECT sand, water, year, count(respiration) AS n, stddev_samp(respiration) AS sd FROM reactor_readings GROUP BY sand, water, year
