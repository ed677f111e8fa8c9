-- Raw weather of fetch run 1, every request of which was answered: one row per city and day.
WITH r AS (
  SELECT cidade,
         TRY_CAST(json_extract(corpo, '$.daily.time') AS VARCHAR[]) AS t,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
         TRY_CAST(json_extract(corpo, '$.daily.precipitation_sum') AS DOUBLE[]) AS p
  FROM respostas_clima WHERE execucao = 1 AND status_http = 200
), idx AS (SELECT r.*, unnest(generate_series(1, len(t))) AS i FROM r)
SELECT cidade, t[i] AS data, tmax[i] AS temp_max_c, tmin[i] AS temp_min_c, p[i] AS precipitacao_mm
FROM idx
