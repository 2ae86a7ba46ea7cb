SELECT (municipio_ibge // 100000)::BIGINT AS state_code, count(DISTINCT municipio_ibge) AS n_municipalities,
       count(*) AS n_records, sum(valor::DECIMAL(38,2))::DOUBLE AS total_valor
FROM investments WHERE municipio_ibge IS NOT NULL GROUP BY 1;
