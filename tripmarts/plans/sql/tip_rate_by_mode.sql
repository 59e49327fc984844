SELECT year, mode, trips, fares, tips, 100 * tips / NULLIF(fares, 0) AS tip_pct
FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, COUNT(*) AS trips,
           CAST(SUM(CAST(fare_amount AS DECIMAL(18, 6))) AS DOUBLE) AS fares,
           CAST(SUM(CAST(tip_amount AS DECIMAL(18, 6))) AS DOUBLE) AS tips
    FROM (
        SELECT pickup_datetime, fare_amount, tip_amount, 'yellow' AS mode FROM silver_yellow
        UNION ALL
        SELECT pickup_datetime, fare_amount, tip_amount, 'rideshare' AS mode FROM silver_rideshare
    ) AS priced
    WHERE fare_amount IS NOT NULL AND tip_amount IS NOT NULL
    GROUP BY 1, 2
) AS sums
