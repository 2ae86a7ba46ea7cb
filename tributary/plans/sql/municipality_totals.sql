SELECT municipio_ibge, count(*) AS n_records, count(valor) AS n_amounts,
       sum(valor::DECIMAL(38,2))::DOUBLE AS total_investido
FROM investments GROUP BY municipio_ibge;
