SELECT zp.Borough AS pickup_borough, zd.Borough AS dropoff_borough, t.mode, COUNT(*) AS count
FROM (
    SELECT pu_location_id, do_location_id, 'yellow' AS mode FROM silver_yellow
    UNION ALL
    SELECT pu_location_id, do_location_id, 'rideshare' AS mode FROM silver_rideshare
) AS t
JOIN zone_dim AS zp ON t.pu_location_id = zp.location_id
JOIN zone_dim AS zd ON t.do_location_id = zd.location_id
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3
