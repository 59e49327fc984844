SELECT check_name AS "check", expected, actual, expected = actual AS ok
FROM (
    SELECT 'trips_by_year_total' AS check_name,
           (SELECT COUNT(*) FROM silver_yellow) AS expected,
           (SELECT CAST(SUM(n) AS BIGINT) FROM (SELECT year(pickup_datetime), COUNT(*) AS n FROM silver_yellow GROUP BY 1)) AS actual
    UNION ALL
    SELECT 'trips_by_period_total', (SELECT COUNT(*) FROM study_trips),
           (SELECT CAST(SUM(n) AS BIGINT) FROM (SELECT year(pickup_datetime), month(pickup_datetime), mode, COUNT(*) AS n FROM study_trips GROUP BY 1, 2, 3))
    UNION ALL
    SELECT 'trips_by_hour_total', (SELECT COUNT(*) FROM study_trips), (SELECT CAST(SUM(count) AS BIGINT) FROM hour_counts)
    UNION ALL
    SELECT 'mode_shift_yoy_total', (SELECT COUNT(*) FROM study_trips), (SELECT CAST(SUM(trips) AS BIGINT) FROM mode_shift)
    UNION ALL
    SELECT 'trips_by_zone_total',
           (SELECT COUNT(*) FROM study_trips AS t JOIN zone_dim AS z ON t.pu_location_id = z.location_id),
           (SELECT CAST(SUM(count) AS BIGINT) FROM zone_counts)
) AS checks
ORDER BY 1
