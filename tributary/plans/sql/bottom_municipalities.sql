SELECT (row_number() OVER (ORDER BY total ASC NULLS FIRST, municipio_ibge ASC NULLS FIRST))::INTEGER AS position,
       municipio_ibge
FROM (SELECT municipio_ibge, sum(valor::DECIMAL(38,2)) AS total FROM investments GROUP BY municipio_ibge)
ORDER BY total ASC NULLS FIRST, municipio_ibge ASC NULLS FIRST LIMIT 10;
