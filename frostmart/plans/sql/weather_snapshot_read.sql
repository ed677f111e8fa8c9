-- The snapshot read back equals the raw weather.
SELECT cidade, data, temp_max_c, temp_min_c, precipitacao_mm FROM clima_bruto
