WITH raw_rows AS (
    SELECT 'yellow' AS mode, tpep_pickup_datetime AS t, tpep_dropoff_datetime AS d, PULocationID AS pu, DOLocationID AS dz, trip_distance AS miles, fare_amount AS fare, copies
    FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips_old GROUP BY ALL) AS a
    UNION ALL
    SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, copies
    FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips_new GROUP BY ALL) AS b
    UNION ALL
    SELECT 'rideshare', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, base_passenger_fare, copies
    FROM (SELECT *, COUNT(*) AS copies FROM rideshare_trips GROUP BY ALL) AS c
),
study AS (
    SELECT *, CAST(year(t) AS INTEGER) AS year FROM raw_rows
    WHERE year(t) IN (2019, 2020, 2025) AND t >= TIMESTAMP '2019-02-01 00:00:00'
),
ended AS (SELECT *, round(abs(fare) * 100) AS cents FROM study WHERE d > t),
-- Of the rows that a refund could cancel, as many are clean as there are more of them than refunds.
kept AS (
    SELECT mode, year, SUM(CASE WHEN cents IS NULL THEN n ELSE greatest(n - refunds - refunds, 0) END) AS trips
    FROM (
        SELECT mode, year, t, d, pu, dz, miles, cents, COUNT(*) AS n, COUNT(*) FILTER (WHERE fare < 0) AS refunds
        FROM ended
        GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
    ) AS alike
    GROUP BY 1, 2
),
counts AS (
    SELECT s.year, s.mode, s.trips, COALESCE(k.trips, 0) AS clean_trips, CASE WHEN s.year = 2019 THEN 11 ELSE 12 END AS months
    FROM (SELECT year, mode, CAST(SUM(copies) AS BIGINT) AS trips FROM study GROUP BY 1, 2) AS s
    LEFT JOIN kept AS k ON s.year = k.year AND s.mode = k.mode
),
based AS (
    SELECT *, MAX(CASE WHEN year = 2019 THEN trips END) OVER m AS base, MAX(CASE WHEN year = 2019 THEN clean_trips END) OVER m AS clean_base,
           CAST(SUM(trips) OVER y AS BIGINT) AS all_trips, CAST(SUM(clean_trips) OVER y AS BIGINT) AS all_clean
    FROM counts
    WINDOW m AS (PARTITION BY mode), y AS (PARTITION BY year)
)
SELECT year, mode, trips, round(100 * trips / all_trips, 1) AS pct, round(100 * trips * 11 / (base * months), 1) AS recovery_pct,
       CAST(clean_trips AS BIGINT) AS clean_trips, round(100 * clean_trips / NULLIF(all_clean, 0), 1) AS clean_pct,
       round(100 * clean_trips * 11 / NULLIF(clean_base * months, 0), 1) AS clean_recovery_pct
FROM based
