SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year
FROM silver_yellow
WHERE year(pickup_datetime) = 2020
