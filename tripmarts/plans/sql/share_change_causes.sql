WITH zones AS (
    SELECT y.year, z.zone,
           COUNT(*) FILTER (WHERE z.at = 2019) AS then_all,
           COUNT(*) FILTER (WHERE z.at = 2019 AND z.mode = 'rideshare') AS then_mine,
           COUNT(*) FILTER (WHERE z.at = y.year) AS now_all,
           COUNT(*) FILTER (WHERE z.at = y.year AND z.mode = 'rideshare') AS now_mine
    FROM (SELECT 2020 AS year UNION ALL SELECT 2025) AS y,
         (SELECT COALESCE(CAST(pu_location_id AS VARCHAR), 'none') AS zone, mode, year(pickup_datetime) AS at FROM study_trips) AS z
    GROUP BY 1, 2
),
shares AS (
    SELECT year,
           then_all / CAST(SUM(then_all) OVER w AS DOUBLE) AS weight_then,
           now_all / CAST(SUM(now_all) OVER w AS DOUBLE) AS weight_now,
           CASE WHEN then_all > 0 THEN then_mine / then_all::DOUBLE ELSE now_mine / now_all::DOUBLE END AS share_then,
           CASE WHEN now_all > 0 THEN now_mine / now_all::DOUBLE ELSE then_mine / then_all::DOUBLE END AS share_now
    FROM zones
    WHERE then_all + now_all > 0
    WINDOW w AS (PARTITION BY year)
)
SELECT CAST(year AS INTEGER) AS year,
       100 * SUM(weight_now * share_now - weight_then * share_then) AS change_pts,
       100 * SUM((weight_now - weight_then) * (share_now + share_then) / 2) AS growth_pts,
       100 * SUM((share_now - share_then) * (weight_now + weight_then) / 2) AS switching_pts
FROM shares
GROUP BY 1
