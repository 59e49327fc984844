SELECT year, payment_type, count,
       round(100 * count / CAST(SUM(count) OVER (PARTITION BY year) AS BIGINT), 1) AS pct
FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, payment_type, COUNT(*) AS count
    FROM silver_yellow
    GROUP BY 1, 2
) AS per_type
ORDER BY 1, 2 NULLS FIRST
