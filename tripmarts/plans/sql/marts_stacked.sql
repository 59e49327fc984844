SELECT 'trips_by_period' AS mart, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(NULL AS INTEGER) AS hour,
       CAST(NULL AS VARCHAR) AS Borough, mode, COUNT(*) AS count,
       CAST(NULL AS DOUBLE) AS pct, CAST(NULL AS DOUBLE) AS change_vs_prev_pts
FROM study_trips
GROUP BY 2, 3, 6
UNION ALL
SELECT 'trips_by_hour', NULL, NULL, hour, NULL, mode, count, NULL, NULL FROM hour_counts
UNION ALL
SELECT 'trips_by_zone', NULL, NULL, NULL, Borough, mode, count, NULL, NULL FROM zone_counts
UNION ALL
SELECT 'mode_shift_yoy', year, NULL, NULL, NULL, mode, trips, pct, change_vs_prev_pts FROM mode_shift
