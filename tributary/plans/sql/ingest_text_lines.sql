SELECT value, ts FROM text_lines;
