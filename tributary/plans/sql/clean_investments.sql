SELECT CASE WHEN regexp_full_match(trim(ano, ' '), '[0-9]{4}') THEN trim(ano, ' ')::INTEGER END AS year,
       municipio_ibge, valor,
       (regexp_full_match(trim(ano, ' '), '[0-9]{4}') IS TRUE AND municipio_ibge IS NOT NULL) AS ok,
       CASE WHEN regexp_full_match(trim(ano, ' '), '[0-9]{4}') IS NOT TRUE THEN 'bad_year'
            WHEN municipio_ibge IS NULL THEN 'no_municipality' END AS reason
FROM investments;
