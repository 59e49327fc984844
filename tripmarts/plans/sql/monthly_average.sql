SELECT year, mode, trips,
       CASE year WHEN 2019 THEN 11 ELSE 12 END AS months,
       round(trips / CASE year WHEN 2019 THEN 11 ELSE 12 END, 1) AS trips_per_month
FROM mode_shift
ORDER BY 1, 2
