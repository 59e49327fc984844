SELECT Borough, mode, count,
       round(100 * count / CAST(SUM(count) OVER (PARTITION BY mode) AS BIGINT), 1) AS pct
FROM zone_counts
ORDER BY 1 NULLS FIRST, 2
