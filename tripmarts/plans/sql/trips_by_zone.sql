SELECT Borough, mode, count FROM zone_counts ORDER BY 1 NULLS FIRST, 2
