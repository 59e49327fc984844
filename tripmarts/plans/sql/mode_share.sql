SELECT year, mode, trips AS count,
       round(100 * trips / CAST(SUM(trips) OVER (PARTITION BY year) AS BIGINT), 1) AS pct
FROM yearly_mode_counts
ORDER BY 1, 2
