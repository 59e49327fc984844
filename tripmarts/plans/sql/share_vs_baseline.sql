SELECT year, mode, pct,
       round(pct - MAX(CASE WHEN year = 2019 THEN pct END) OVER (PARTITION BY mode), 1) AS change_vs_baseline_pts
FROM mode_shift
ORDER BY 1, 2
