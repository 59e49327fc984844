SELECT Borough, mode, trips_2019, trips_2025,
       CASE WHEN trips_2019 > 0 THEN round(100 * trips_2025 * 11 / (trips_2019 * 12), 1) END AS recovery_pct
FROM (
    SELECT z.Borough, t.mode,
           CAST(SUM(CASE WHEN year(t.pickup_datetime) = 2019 THEN 1 ELSE 0 END) AS BIGINT) AS trips_2019,
           CAST(SUM(CASE WHEN year(t.pickup_datetime) = 2025 THEN 1 ELSE 0 END) AS BIGINT) AS trips_2025
    FROM study_trips AS t
    JOIN zone_dim AS z ON t.pu_location_id = z.location_id
    WHERE year(t.pickup_datetime) IN (2019, 2025)
    GROUP BY 1, 2
) AS per_borough
ORDER BY 1 NULLS FIRST, 2
