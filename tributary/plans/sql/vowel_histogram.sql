WITH tokens AS (SELECT ts, unnest(string_split(value, ' ')) AS token FROM text_lines)
SELECT length(regexp_replace(lower(token), '[^aeiou]', '', 'g'))::BIGINT AS n_vowels, count(*) AS n_words
FROM tokens GROUP BY 1;
