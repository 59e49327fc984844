WITH raw_rows AS (
    SELECT 'yellow' AS feed, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           fare_amount AS fare, PULocationID AS zone_id
    FROM yellow_trips_old
    UNION ALL
    SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, PULocationID FROM yellow_trips_new
    UNION ALL
    SELECT 'rideshare', pickup_datetime, dropoff_datetime, base_passenger_fare, PULocationID FROM rideshare_trips
),
zone_ids AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zones),
row_checks AS (
    SELECT feed,
           SUM(CASE WHEN pickup IS NULL THEN 1 ELSE 0 END) AS null_pickup,
           SUM(CASE WHEN year(pickup) NOT IN (2019, 2020, 2025) THEN 1 ELSE 0 END) AS outside_study_years,
           SUM(CASE WHEN year(pickup) = 2019 AND pickup < TIMESTAMP '2019-02-01 00:00:00' THEN 1 ELSE 0 END) AS before_cutoff,
           SUM(CASE WHEN dropoff < pickup THEN 1 ELSE 0 END) AS dropoff_before_pickup,
           SUM(CASE WHEN fare < 0 THEN 1 ELSE 0 END) AS negative_fare,
           SUM(CASE WHEN zone_id IS NULL OR zone_id NOT IN (SELECT id FROM zone_ids) THEN 1 ELSE 0 END) AS unmatched_pickup_zone
    FROM raw_rows
    GROUP BY feed
),
repeats AS (
    SELECT 'yellow' AS feed, (SELECT COUNT(*) FROM yellow_trips_old) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_trips_old))
         + (SELECT COUNT(*) FROM yellow_trips_new) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_trips_new)) AS repeated_row
    UNION ALL
    SELECT 'rideshare', (SELECT COUNT(*) FROM rideshare_trips) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rideshare_trips))
),
feeds AS (SELECT * FROM (VALUES ('yellow'), ('rideshare')) AS f(feed)),
all_checks AS (
    SELECT f.feed, c.null_pickup, c.outside_study_years, c.before_cutoff, c.dropoff_before_pickup,
           c.negative_fare, c.unmatched_pickup_zone, r.repeated_row
    FROM feeds AS f
    LEFT JOIN row_checks AS c ON c.feed = f.feed
    LEFT JOIN repeats AS r ON r.feed = f.feed
)
SELECT feed, "check", CAST(COALESCE(rows, 0) AS BIGINT) AS rows
FROM all_checks
UNPIVOT INCLUDE NULLS (rows FOR "check" IN (null_pickup, outside_study_years, before_cutoff, dropoff_before_pickup,
                                        negative_fare, unmatched_pickup_zone, repeated_row))
ORDER BY 1, 2
