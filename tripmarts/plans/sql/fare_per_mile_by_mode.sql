SELECT year, mode, priced_trips, round(miles, 3) AS miles, round(fares, 2) AS fares,
       round(fares / miles, 2) AS fare_per_mile
FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, COUNT(*) AS priced_trips,
           SUM(trip_distance) AS miles, SUM(fare_amount) AS fares
    FROM (
        SELECT pickup_datetime, trip_distance, fare_amount, 'yellow' AS mode FROM silver_yellow
        UNION ALL
        SELECT pickup_datetime, trip_distance, fare_amount, 'rideshare' AS mode FROM silver_rideshare
    ) AS priced
    WHERE trip_distance > 0 AND fare_amount > 0
    GROUP BY 1, 2
) AS sums
ORDER BY 1, 2
