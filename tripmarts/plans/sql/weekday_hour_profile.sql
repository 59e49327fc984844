SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       mode, COUNT(*) AS count
FROM study_trips
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
