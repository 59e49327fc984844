SELECT mode, kind, hour, count
FROM (
    SELECT mode, 'peak' AS kind, hour, count,
           row_number() OVER (PARTITION BY mode ORDER BY count DESC, hour) AS rn
    FROM hour_counts
    UNION ALL
    SELECT mode, 'trough' AS kind, hour, count,
           row_number() OVER (PARTITION BY mode ORDER BY count, hour) AS rn
    FROM hour_counts
) AS ranked
WHERE rn = 1
ORDER BY 1, 2
