SELECT ano, municipio_ibge, valor FROM investments;
