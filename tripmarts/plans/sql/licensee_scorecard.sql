WITH rides AS (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, hvfhs_license_num, driver_pay, base_passenger_fare,
           epoch_us(pickup_datetime) - epoch_us(request_datetime) AS wait
    FROM rideshare_trips
    WHERE year(pickup_datetime) IN (2019, 2020, 2025) AND pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
),
waits AS (
    SELECT year, hvfhs_license_num, wait,
           row_number() OVER (PARTITION BY year, hvfhs_license_num ORDER BY wait) AS place,
           COUNT(*) OVER (PARTITION BY year, hvfhs_license_num) AS n
    FROM rides
    WHERE wait IS NOT NULL
),
totals AS (
    SELECT year, hvfhs_license_num, COUNT(*) AS trips,
           SUM(CASE WHEN driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL THEN round(driver_pay * 100) END) AS pay,
           SUM(CASE WHEN driver_pay IS NOT NULL AND base_passenger_fare IS NOT NULL THEN round(base_passenger_fare * 100) END) AS fares
    FROM rides
    GROUP BY 1, 2
)
SELECT t.year, t.hvfhs_license_num, t.trips,
       round(100 * t.trips / CAST(SUM(t.trips) OVER (PARTITION BY t.year) AS BIGINT), 1) AS pct,
       100 * t.pay / NULLIF(t.fares, 0) AS driver_pay_pct,
       w.wait / 1000000.0::DOUBLE AS median_wait_seconds
FROM totals AS t
LEFT JOIN (SELECT * FROM waits WHERE place = (n + 1) // 2) AS w ON t.year = w.year AND t.hvfhs_license_num = w.hvfhs_license_num
