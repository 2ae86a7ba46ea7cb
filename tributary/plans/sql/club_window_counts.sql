WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines),
hits AS (SELECT floor(epoch_us(ts) / 2000000)::BIGINT AS pane, token FROM tokens WHERE lower(token) IN ('américa-mg', 'america-mg', 'atlético', 'atletico', 'atlético-go', 'atletico-go', 'atlético-mg', 'bahia', 'bragantino', 'ceará', 'ceara', 'chapecoense', 'corinthians', 'cuiabá', 'cuiaba', 'flamengo', 'fortaleza', 'fluminense', 'grêmio', 'gremio', 'internacional', 'juventude', 'palmeiras', 'santos', 'são paulo', 'sao paulo', 'sport')),
counts AS (SELECT to_timestamp((pane + i) * 2) AS window_end, token, count(*) AS n
           FROM hits, range(1, 16) r(i) GROUP BY 1, 2)
SELECT window_end, token, n FROM counts;
