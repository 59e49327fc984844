SELECT hour, mode, count FROM hour_counts ORDER BY 1, 2
