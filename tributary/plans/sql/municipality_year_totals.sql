SELECT ano, municipio_ibge, count(*) AS n_records, count(valor) AS n_amounts,
       sum(valor::DECIMAL(38,2))::DOUBLE AS total_valor
FROM investments GROUP BY ano, municipio_ibge;
