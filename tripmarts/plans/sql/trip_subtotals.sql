SELECT CAST(year(t.pickup_datetime) AS INTEGER) AS year, z.Borough, t.mode,
       GROUPING(year(t.pickup_datetime)) = 1 AS all_years,
       GROUPING(z.Borough) = 1 AS all_boroughs,
       GROUPING(t.mode) = 1 AS all_modes,
       COUNT(*) AS count
FROM study_trips AS t
JOIN zone_dim AS z ON t.pu_location_id = z.location_id
GROUP BY CUBE (year(t.pickup_datetime), z.Borough, t.mode)
