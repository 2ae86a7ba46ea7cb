WITH totals AS (
    SELECT municipio_ibge, CAST(trim(ano, ' ') AS INTEGER) AS year, sum(CAST(valor AS DECIMAL(38, 2))) AS total
    FROM investments
    WHERE regexp_full_match(trim(ano, ' '), '[0-9]{4}') AND municipio_ibge IS NOT NULL
    GROUP BY ALL
)
SELECT t.municipio_ibge, t.year,
       CAST(t.total AS DOUBLE) AS total_valor,
       CAST(p.total AS DOUBLE) AS previous_valor,
       CAST(t.total - p.total AS DOUBLE) AS change_valor
FROM totals t LEFT JOIN totals p ON p.municipio_ibge = t.municipio_ibge AND p.year = t.year - 1
