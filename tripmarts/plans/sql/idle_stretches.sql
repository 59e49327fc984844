WITH spans AS (
    SELECT 2019 AS year, TIMESTAMP '2019-02-01 00:00:00' AS lo, TIMESTAMP '2020-01-01 00:00:00' AS hi
    UNION ALL SELECT 2020, TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2021-01-01 00:00:00'
    UNION ALL SELECT 2025, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00'
),
listed AS (
    SELECT DISTINCT s.year, s.lo, s.hi, m.mode, z.location_id
    FROM zone_dim AS z, spans AS s, (SELECT 'yellow' AS mode UNION ALL SELECT 'rideshare') AS m
    WHERE z.location_id NOT IN (264, 265)
),
moments AS (
    SELECT year, mode, location_id, lo AS moment FROM listed
    UNION SELECT year, mode, location_id, hi FROM listed
    UNION SELECT l.year, l.mode, l.location_id, t.pickup_datetime
    FROM listed AS l
    JOIN study_trips AS t ON t.mode = l.mode AND t.pu_location_id = l.location_id AND year(t.pickup_datetime) = l.year
),
gaps AS (
    SELECT year, mode, location_id, moment AS idle_from,
           lead(moment) OVER (PARTITION BY year, mode, location_id ORDER BY moment) AS idle_until
    FROM moments
)
SELECT CAST(year AS INTEGER) AS year, mode, location_id, idle_from, idle_until,
       (epoch_us(idle_until) - epoch_us(idle_from)) / 3600000000.0::DOUBLE AS idle_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, mode, location_id ORDER BY epoch_us(idle_until) - epoch_us(idle_from) DESC, idle_from) AS place
    FROM gaps WHERE idle_until IS NOT NULL
) AS ranked
WHERE place = 1
