SELECT *
FROM yellow_trips_old
WHERE year(tpep_pickup_datetime) IN (2019, 2020, 2025)
  AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
