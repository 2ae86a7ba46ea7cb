SELECT ano, count(*) AS n_records, sum(valor::DECIMAL(38,2))::DOUBLE AS total_valor,
       sum(valor::DECIMAL(38,2))::DOUBLE / count(*) AS mean_valor
FROM investments GROUP BY ano;
