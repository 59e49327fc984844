SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       mode,
       COUNT(*) AS count
FROM study_trips
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
