-- Shared definitions for the reference SQL: silver tables, study trips and the
-- zone dimension, written straight from the window's definition
-- (year list AND cutoff), independently of the range form the library emits.
silver_yellow AS (
    SELECT
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        trip_distance,
        CAST(PULocationID AS INTEGER) AS pu_location_id,
        CAST(DOLocationID AS INTEGER) AS do_location_id,
        CAST(payment_type AS INTEGER) AS payment_type,
        fare_amount,
        tip_amount,
        total_amount
    FROM (
        SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
               trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount
        FROM yellow_trips_old
        UNION ALL
        SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
               trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount
        FROM yellow_trips_new
    ) AS raw_yellow
    WHERE year(tpep_pickup_datetime) IN (2019, 2020, 2025)
      AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
),
silver_rideshare AS (
    SELECT
        pickup_datetime,
        dropoff_datetime,
        CAST(PULocationID AS INTEGER) AS pu_location_id,
        CAST(DOLocationID AS INTEGER) AS do_location_id,
        trip_miles AS trip_distance,
        base_passenger_fare AS fare_amount,
        tips AS tip_amount
    FROM rideshare_trips
    WHERE year(pickup_datetime) IN (2019, 2020, 2025)
      AND pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
),
study_trips AS (
    SELECT pickup_datetime, pu_location_id, 'yellow' AS mode FROM silver_yellow
    UNION ALL
    SELECT pickup_datetime, pu_location_id, 'rideshare' AS mode FROM silver_rideshare
),
zone_dim AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, Borough FROM taxi_zones
),
yearly_mode_counts AS (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, COUNT(*) AS trips
    FROM study_trips
    GROUP BY 1, 2
),
mode_shift AS (
    SELECT year, mode, trips, pct,
           round(pct - lag(pct) OVER (PARTITION BY mode ORDER BY year), 1) AS change_vs_prev_pts
    FROM (
        SELECT year, mode, trips,
               round(100 * trips / CAST(SUM(trips) OVER (PARTITION BY year) AS BIGINT), 1) AS pct
        FROM yearly_mode_counts
    ) AS shares
),
zone_counts AS (
    SELECT z.Borough, t.mode, COUNT(*) AS count
    FROM study_trips AS t
    JOIN zone_dim AS z ON t.pu_location_id = z.location_id
    GROUP BY 1, 2
),
hour_counts AS (
    SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, mode, COUNT(*) AS count
    FROM study_trips
    GROUP BY 1, 2
)
