SELECT municipio_ibge FROM investments GROUP BY municipio_ibge
ORDER BY sum(valor::DECIMAL(38,2)) DESC NULLS LAST, municipio_ibge ASC NULLS FIRST LIMIT 1;
