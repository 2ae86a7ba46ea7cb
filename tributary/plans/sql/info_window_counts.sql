WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines),
hits AS (SELECT floor(epoch_us(ts) / 2000000)::BIGINT AS pane, token FROM tokens WHERE contains(upper(token), 'INFO')),
counts AS (SELECT to_timestamp((pane + i) * 2) AS window_end, token, count(*) AS n
           FROM hits, range(1, 11) r(i) GROUP BY 1, 2)
SELECT window_end, token, n FROM counts;
