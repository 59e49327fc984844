WITH daily AS (
    SELECT pu_location_id, mode, CAST(pickup_datetime AS DATE) AS day, COUNT(*) AS trips
    FROM study_trips
    WHERE year(pickup_datetime) = 2020 AND pu_location_id IS NOT NULL
    GROUP BY 1, 2, 3
),
sums AS (
    SELECT d.pu_location_id, d.mode, c.passed,
           CAST(SUM(CASE WHEN d.day < DATE '2020-01-01' + CAST(c.passed AS INTEGER) THEN d.trips ELSE 0 END) AS BIGINT) AS before,
           CAST(SUM(d.trips) AS BIGINT) AS total
    FROM daily AS d, range(1, 366) AS c(passed)
    GROUP BY 1, 2, 3
)
SELECT pu_location_id, mode, DATE '2020-01-01' + CAST(passed AS INTEGER) AS collapse_date,
       before / passed::DOUBLE AS before_per_day, (total - before) / (366 - passed)::DOUBLE AS after_per_day
FROM (
    SELECT *, row_number() OVER (PARTITION BY pu_location_id, mode ORDER BY 366 * before - total * passed DESC, passed) AS place
    FROM sums
) AS ranked
WHERE place = 1 AND 366 * before - total * passed > 0
