WITH totals AS (SELECT municipio_ibge, sum(valor::DECIMAL(38, 2)) AS total FROM investments
                WHERE municipio_ibge IS NOT NULL AND isfinite(valor) GROUP BY 1),
reached AS (SELECT *, row_number() OVER w AS position, sum(total) OVER w AS cumulative, sum(total) OVER () AS whole FROM totals
            WINDOW w AS (ORDER BY total DESC, municipio_ibge ROWS UNBOUNDED PRECEDING))
SELECT position, municipio_ibge, total::DOUBLE AS total_valor, cumulative::DOUBLE AS cumulative_valor, cumulative::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share FROM reached;
