SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, COUNT(*) AS count
FROM silver_yellow
GROUP BY 1
ORDER BY 1
