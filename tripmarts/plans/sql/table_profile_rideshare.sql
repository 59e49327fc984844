SELECT column_name AS "column",
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
       END AS type,
       (SELECT COUNT(*) FROM rideshare_trips) AS row_count
FROM information_schema.columns
WHERE table_name = 'rideshare_trips'
