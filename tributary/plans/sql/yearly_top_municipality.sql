SELECT ano, municipio_ibge, total::DOUBLE AS total_investido FROM (
  SELECT ano, municipio_ibge, total,
         row_number() OVER (PARTITION BY ano ORDER BY total DESC NULLS LAST, municipio_ibge ASC NULLS FIRST) AS rn
  FROM (SELECT ano, municipio_ibge, sum(valor::DECIMAL(38,2)) AS total
        FROM investments WHERE ano IS NOT NULL GROUP BY ano, municipio_ibge))
WHERE rn = 1;
