-- Stored weather responses that cannot be used, with the reason.
WITH r AS (
  SELECT id_requisicao, execucao, cidade, status_http,
         TRY_CAST(json_extract(corpo, '$.daily.time') AS VARCHAR[]) AS t,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
         TRY_CAST(json_extract(corpo, '$.daily.precipitation_sum') AS DOUBLE[]) AS p
  FROM respostas_clima
), m AS (
  SELECT id_requisicao, execucao, cidade,
         CASE WHEN status_http IS NULL THEN 'no response'
              WHEN status_http <> 200 THEN 'status'
              WHEN t IS NULL OR tmax IS NULL OR tmin IS NULL OR p IS NULL THEN 'no daily'
              WHEN len(tmax) <> len(t) OR len(tmin) <> len(t) OR len(p) <> len(t) THEN 'unequal lengths' END AS motivo
  FROM r
)
SELECT * FROM m WHERE motivo IS NOT NULL
