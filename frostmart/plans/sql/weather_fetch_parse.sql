-- Good stored weather responses as one row per city and day.
WITH r AS (
  SELECT id_requisicao, execucao, cidade, status_http,
         TRY_CAST(json_extract(corpo, '$.daily.time') AS VARCHAR[]) AS t,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
         TRY_CAST(json_extract(corpo, '$.daily.precipitation_sum') AS DOUBLE[]) AS p
  FROM respostas_clima
), good AS (
  SELECT * FROM r WHERE status_http = 200 AND t IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
    AND p IS NOT NULL AND len(tmax) = len(t) AND len(tmin) = len(t) AND len(p) = len(t)
), idx AS (SELECT good.*, unnest(generate_series(1, len(t))) AS i FROM good)
SELECT id_requisicao, execucao, cidade, CAST(t[i] AS DATE) AS data, tmax[i] AS temp_max_c,
       tmin[i] AS temp_min_c, p[i] AS precipitacao_mm
FROM idx
