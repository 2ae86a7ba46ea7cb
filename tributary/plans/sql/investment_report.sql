WITH totals AS (
  SELECT municipio_ibge, sum(valor::DECIMAL(38,2)) AS total FROM investments GROUP BY municipio_ibge),
bottom AS (
  SELECT list(municipio_ibge ORDER BY total ASC NULLS FIRST, municipio_ibge ASC NULLS FIRST) AS codes FROM totals)
SELECT (SELECT sum(valor::DECIMAL(38,2))::DOUBLE / nullif(count(*), 0) FROM investments WHERE ano IN ('2010', '2011'))
         AS mean_valor_2010_2011,
       (SELECT municipio_ibge FROM totals ORDER BY total DESC NULLS LAST, municipio_ibge ASC NULLS FIRST LIMIT 1)
         AS top_municipio_ibge,
       (SELECT codes[1:10] FROM bottom) AS bottom_municipios;
