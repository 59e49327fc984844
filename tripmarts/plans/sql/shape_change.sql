WITH found AS (
    SELECT mode, year(pickup_datetime) AS year, unnest(['hour', 'weekday', 'pickup_zone']) AS dimension,
           unnest([hour(pickup_datetime), isodow(pickup_datetime), COALESCE(pu_location_id, -999999)]) AS value
    FROM study_trips
),
shares AS (
    SELECT f.mode, f.year, dimension, value, COUNT(*) / ANY_VALUE(y.trips) AS share
    FROM found AS f JOIN yearly_mode_counts AS y ON f.mode = y.mode AND f.year = y.year
    GROUP BY 1, 2, 3, 4
),
pairs AS (
    SELECT mode, l.year, dimension, value, l.share AS now, 0 AS before FROM shares AS l WHERE l.year > 2019
    UNION ALL
    SELECT b.mode, y.year, dimension, value, 0, b.share
    FROM shares AS b JOIN yearly_mode_counts AS y ON b.mode = y.mode AND y.year > 2019
    WHERE b.year = 2019
)
SELECT mode, dimension, CAST(year AS INTEGER) AS year, 50 * SUM(moved) AS moved_pct
FROM (
    SELECT mode, dimension, year, value, abs(SUM(now) - SUM(before)) AS moved FROM pairs GROUP BY ALL
) AS moves
WHERE mode IN (SELECT mode FROM yearly_mode_counts WHERE year = 2019)
GROUP BY 1, 2, 3
