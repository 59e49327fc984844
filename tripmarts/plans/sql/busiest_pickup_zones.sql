SELECT year, mode, CAST(rank AS INTEGER) AS rank, pu_location_id, count, pct
FROM (
    SELECT year, mode, pu_location_id, count,
           round(100 * count / CAST(SUM(count) OVER (PARTITION BY year, mode) AS BIGINT), 1) AS pct,
           CASE WHEN pu_location_id IS NOT NULL THEN
               row_number() OVER (PARTITION BY year, mode, pu_location_id IS NULL ORDER BY count DESC, pu_location_id)
           END AS rank
    FROM (
        SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, pu_location_id, COUNT(*) AS count
        FROM study_trips
        GROUP BY 1, 2, 3
    ) AS per_zone
) AS ranked
WHERE pu_location_id IS NOT NULL AND rank <= 10
ORDER BY 1, 2, 3
