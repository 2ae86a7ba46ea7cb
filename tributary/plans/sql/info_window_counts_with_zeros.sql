WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines),
hits AS (SELECT floor(epoch_us(ts) / 2000000)::BIGINT AS pane, token FROM tokens WHERE contains(upper(token), 'INFO')),
counts AS (SELECT to_timestamp((pane + i) * 2) AS window_end, token, count(*) AS n
           FROM hits, range(1, 11) r(i) GROUP BY 1, 2),
firsts AS (SELECT token, min(window_end) AS first_end FROM counts GROUP BY token),
last AS (SELECT max(window_end) AS last_end FROM counts),
grid AS (SELECT token, unnest(generate_series(first_end, last_end, INTERVAL 2 SECOND)) AS window_end FROM firsts, last)
SELECT g.window_end, g.token, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (window_end, token);
