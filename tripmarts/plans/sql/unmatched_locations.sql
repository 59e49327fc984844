SELECT mode, pu_location_id, COUNT(*) AS count
FROM study_trips AS t
WHERE NOT EXISTS (SELECT 1 FROM zone_dim AS z WHERE z.location_id = t.pu_location_id)
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
