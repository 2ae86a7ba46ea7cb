SELECT ts, value, length(replace(value, ' ', ''))::BIGINT AS n_chars FROM text_lines;
