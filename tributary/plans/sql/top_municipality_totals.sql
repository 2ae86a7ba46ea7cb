SELECT (row_number() OVER (ORDER BY total DESC NULLS LAST, municipio_ibge ASC NULLS FIRST))::INTEGER AS position,
       municipio_ibge, total::DOUBLE AS total_investido
FROM (SELECT municipio_ibge, sum(valor::DECIMAL(38,2)) AS total FROM investments GROUP BY municipio_ibge)
ORDER BY total DESC NULLS LAST, municipio_ibge ASC NULLS FIRST LIMIT 5;
