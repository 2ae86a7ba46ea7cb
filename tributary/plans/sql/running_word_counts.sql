WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines)
SELECT token, count(*) AS n FROM tokens GROUP BY token;
