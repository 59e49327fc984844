SELECT trip_distance, total_amount FROM yellow_trips_old WHERE trip_distance > 10
UNION ALL
SELECT trip_distance, total_amount FROM yellow_trips_new WHERE trip_distance > 10
