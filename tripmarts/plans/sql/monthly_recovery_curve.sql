SELECT year, month, mode, count, baseline_count,
       round(100 * count / baseline_count, 1) AS pct_of_baseline
FROM (
    SELECT year, month, mode, count,
           MAX(CASE WHEN year = 2019 THEN count END) OVER (PARTITION BY mode, month) AS baseline_count
    FROM (
        SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
               mode, COUNT(*) AS count
        FROM study_trips
        GROUP BY 1, 2, 3
    ) AS by_period
) AS with_base
ORDER BY 1, 2, 3
