SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       pu_location_id,
       mode,
       COUNT(*) AS count
FROM study_trips
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2, 3, 4 NULLS FIRST, 5
