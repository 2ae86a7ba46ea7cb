WITH watched(word, since, until) AS (VALUES
  ('flamengo', TIMESTAMP '2024-05-06 09:00:00', TIMESTAMP '2024-05-06 11:00:00'),
  ('gol', TIMESTAMP '2024-05-06 09:30:00', TIMESTAMP '2024-05-06 10:30:00'),
  ('grêmio', TIMESTAMP '2024-05-06 10:00:00', TIMESTAMP '2024-05-06 11:00:00')),
tokens AS (SELECT ts::TIMESTAMP AS ts, lower(unnest(string_split(value, ' '))) AS word FROM text_lines),
hits AS (SELECT floor(epoch_us(ts) / 2000000)::BIGINT AS pane, word FROM tokens JOIN watched USING (word) WHERE ts >= since AND ts < until),
counts AS (SELECT (pane + i) * 2 AS ending, word, count(*) AS n FROM hits, range(1, 16) r(i) GROUP BY ALL),
newest AS (SELECT (floor(max(epoch_us(ts)) / 2000000)::BIGINT + 1) * 2 AS last_end FROM text_lines),
ends AS (SELECT word, unnest(range(epoch(since)::BIGINT + 2, least(epoch(until)::BIGINT, last_end) + 1, 2)) AS ending FROM watched, newest)
SELECT to_timestamp(ending) AS window_end, word, coalesce(n, 0) AS n FROM ends LEFT JOIN counts USING (ending, word);
