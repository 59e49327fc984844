SELECT hour, rideshare, yellow, round(rideshare / yellow, 1) AS ratio
FROM (
    SELECT hour,
           CAST(SUM(CASE WHEN mode = 'rideshare' THEN count END) AS BIGINT) AS rideshare,
           CAST(SUM(CASE WHEN mode = 'yellow' THEN count END) AS BIGINT) AS yellow
    FROM hour_counts
    GROUP BY hour
) AS wide
ORDER BY 1
