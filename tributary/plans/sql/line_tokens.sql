SELECT ts, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS position,
       unnest(string_split(value, ' ')) AS token
FROM text_lines;
