WITH typed AS (
    SELECT table_name, column_name,
           CASE data_type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'bigint'
               WHEN 'INTEGER' THEN 'int'
               WHEN 'DOUBLE' THEN 'double'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type)
           END AS type
    FROM information_schema.columns
    WHERE table_name IN ('yellow_trips_old', 'yellow_trips_new')
),
old_cols AS (SELECT column_name, type FROM typed WHERE table_name = 'yellow_trips_old'),
new_cols AS (SELECT column_name, type FROM typed WHERE table_name = 'yellow_trips_new')
SELECT COALESCE(o.column_name, n.column_name) AS "column", o.type AS old_type, n.type AS new_type
FROM old_cols AS o
FULL OUTER JOIN new_cols AS n ON o.column_name = n.column_name
WHERE o.type IS DISTINCT FROM n.type
ORDER BY 1
