WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines)
SELECT ts, token FROM tokens WHERE regexp_matches(token, '\p{Nd}$');
