SELECT (row_number() OVER ())::INTEGER AS position, column_name AS name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS type
FROM (DESCRIBE activity_readings);
