WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY token)
SELECT (row_number() OVER (ORDER BY n DESC, token))::INTEGER AS position, token, n
FROM counts ORDER BY n DESC, token LIMIT 20;
