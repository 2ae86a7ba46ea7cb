WITH logs AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, upper(string_split(value, ' ')[1]) AS level, string_split(value, ' ')[3] AS service
    FROM text_lines
    WHERE regexp_full_match(string_split(value, ' ')[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND string_split(value, ' ')[3] <> ''
)
SELECT window_start, service, count(*) AS n_lines,
       count(*) FILTER (contains(level, 'ERROR')) AS n_errors,
       count(*) FILTER (contains(level, 'WARN')) AS n_warnings,
       count(*) FILTER (contains(level, 'ERROR')) / count(*) AS error_share
FROM logs GROUP BY window_start, service
