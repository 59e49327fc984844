SELECT year, mode, CAST(MAX(under_way) AS BIGINT) AS peak_trips, arg_max(moment, (under_way, -epoch_us(moment))) AS peak_time
FROM (
    SELECT year, mode, moment, SUM(step) OVER (PARTITION BY year, mode ORDER BY moment) AS under_way
    FROM (
        SELECT year, mode, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
        FROM (
            SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, pickup_datetime, dropoff_datetime
            FROM (
                SELECT pickup_datetime, dropoff_datetime, 'yellow' AS mode FROM silver_yellow
                UNION ALL
                SELECT pickup_datetime, dropoff_datetime, 'rideshare' AS mode FROM silver_rideshare
            ) AS trips
            WHERE dropoff_datetime > pickup_datetime
        ) AS timed
    ) AS steps
) AS running
GROUP BY 1, 2
