SELECT year, mode, airport_trips,
       round(100 * airport_trips / CAST(SUM(airport_trips) OVER (PARTITION BY year) AS BIGINT), 1) AS pct
FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, mode, COUNT(*) AS airport_trips
    FROM study_trips
    WHERE pu_location_id IN (SELECT CAST(LocationID AS INTEGER) FROM taxi_zones WHERE service_zone = 'Airport')
    GROUP BY 1, 2
) AS counts
