SELECT year, mode, timed_trips,
       round(q50 / 60.0, 2) AS median_minutes,
       round(q90 / 60.0, 2) AS p90_minutes
FROM (
    SELECT year, mode, COUNT(*) AS timed_trips,
           list_sort(list(seconds))[CAST((COUNT(*) * 1 + 1) // 2 AS BIGINT)] AS q50,
           list_sort(list(seconds))[CAST((COUNT(*) * 9 + 9) // 10 AS BIGINT)] AS q90
    FROM (
        SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode,
               date_diff('microsecond', pickup_datetime, dropoff_datetime) // 1000000 AS seconds
        FROM (
            SELECT pickup_datetime, dropoff_datetime, 'yellow' AS mode FROM silver_yellow
            UNION ALL
            SELECT pickup_datetime, dropoff_datetime, 'rideshare' AS mode FROM silver_rideshare
        ) AS timed
        WHERE dropoff_datetime > pickup_datetime
    ) AS durations
    GROUP BY 1, 2
) AS ranked
ORDER BY 1, 2
