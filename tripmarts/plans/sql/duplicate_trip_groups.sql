SELECT tbl AS "table", CAST(copies AS BIGINT) AS copies, COUNT(*) AS distinct_rows
FROM (
    SELECT 'yellow_trips_old' AS tbl, copies FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips_old GROUP BY ALL)
    UNION ALL
    SELECT 'yellow_trips_new', copies FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips_new GROUP BY ALL)
    UNION ALL
    SELECT 'rideshare_trips', copies FROM (SELECT *, COUNT(*) AS copies FROM rideshare_trips GROUP BY ALL)
) AS grouped
WHERE copies >= 2
GROUP BY 1, 2
ORDER BY 1, 2
