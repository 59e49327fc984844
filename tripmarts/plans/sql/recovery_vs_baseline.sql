SELECT year, mode, round(trips / months, 1) AS trips_per_month,
       round(100 * trips * 11 / (MAX(CASE WHEN year = 2019 THEN trips END) OVER (PARTITION BY mode) * months), 1) AS recovery_pct
FROM (
    SELECT year, mode, trips, CASE year WHEN 2019 THEN 11 ELSE 12 END AS months
    FROM mode_shift
) AS per_month
ORDER BY 1, 2
