SELECT 'yellow' AS "table", COUNT(*) AS row_count FROM silver_yellow
UNION ALL SELECT 'fhvhv', COUNT(*) FROM silver_rideshare
UNION ALL SELECT 'trips_by_year', COUNT(DISTINCT year(pickup_datetime)) FROM silver_yellow
UNION ALL SELECT 'trips_by_period', COUNT(*) FROM (SELECT DISTINCT year(pickup_datetime), month(pickup_datetime), mode FROM study_trips)
UNION ALL SELECT 'trips_by_hour', COUNT(*) FROM hour_counts
UNION ALL SELECT 'trips_by_zone', COUNT(*) FROM zone_counts
UNION ALL SELECT 'mode_shift_yoy', COUNT(*) FROM mode_shift
