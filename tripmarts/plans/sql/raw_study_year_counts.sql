SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, COUNT(*) AS count
FROM (SELECT tpep_pickup_datetime FROM yellow_trips_old UNION ALL SELECT tpep_pickup_datetime FROM yellow_trips_new) AS raw_yellow
WHERE year(tpep_pickup_datetime) IN (2019, 2020, 2025)
GROUP BY 1
ORDER BY 1
