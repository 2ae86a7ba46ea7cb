SELECT sum(valor::DECIMAL(38,2))::DOUBLE / nullif(count(*), 0) AS mean_valor
FROM investments WHERE ano IN ('2010', '2011');
