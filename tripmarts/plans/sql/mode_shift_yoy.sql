SELECT year, mode, trips, pct, change_vs_prev_pts FROM mode_shift ORDER BY 1, 2
