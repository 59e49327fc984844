SELECT y.year, COUNT(*) AS routes, CAST(SUM(y.trips) AS BIGINT) AS yellow_trips,
       CAST(SUM(y.fares) AS DOUBLE) AS yellow_fares,
       SUM(y.trips * r.mean_fare) AS rideshare_cost,
       SUM(y.trips * r.mean_fare) / NULLIF(CAST(SUM(y.fares) AS DOUBLE), 0) AS price_ratio
FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, pu_location_id, do_location_id, COUNT(*) AS trips,
           SUM(CAST(fare_amount AS DECIMAL(18, 6))) AS fares
    FROM silver_yellow
    WHERE fare_amount IS NOT NULL AND pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
    GROUP BY 1, 2, 3
) AS y
JOIN (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, pu_location_id, do_location_id, AVG(fare_amount) AS mean_fare
    FROM silver_rideshare
    WHERE fare_amount IS NOT NULL
    GROUP BY 1, 2, 3
) AS r USING (year, pu_location_id, do_location_id)
GROUP BY 1
