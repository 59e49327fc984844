WITH zones AS (
    SELECT *, COUNT(*) OVER (PARTITION BY LocationID) AS listings FROM taxi_zones
)
SELECT LocationID, Borough, Zone, service_zone, 'repeated_id' AS issue FROM zones WHERE listings > 1
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'missing_borough' FROM zones WHERE Borough IS NULL OR Borough = ''
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'untrimmed_text' FROM zones
WHERE starts_with(Borough, ' ') OR ends_with(Borough, ' ') OR starts_with(Zone, ' ') OR ends_with(Zone, ' ')
ORDER BY 1, 5
