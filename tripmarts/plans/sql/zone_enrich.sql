SELECT t.pickup_datetime, t.pu_location_id, t.mode, z.Borough
FROM study_trips AS t
JOIN zone_dim AS z ON t.pu_location_id = z.location_id
