-- Per fetch run: requests, failures, the source served and its rows.
WITH r AS (
  SELECT execucao, status_http,
         TRY_CAST(json_extract(corpo, '$.daily.time') AS VARCHAR[]) AS t,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax,
         TRY_CAST(json_extract(corpo, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
         TRY_CAST(json_extract(corpo, '$.daily.precipitation_sum') AS DOUBLE[]) AS p
  FROM respostas_clima
), f AS (
  SELECT *, coalesce(t IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL AND p IS NOT NULL
            AND len(tmax) = len(t) AND len(tmin) = len(t) AND len(p) = len(t), false) AS ok
  FROM r
), c AS (
  SELECT execucao, count(*) AS requisicoes,
         count(*) FILTER (WHERE status_http IS NULL OR status_http <> 200) AS falhas,
         count(*) FILTER (WHERE status_http = 200 AND NOT ok) AS ruins,
         sum(len(t)) FILTER (WHERE status_http = 200 AND ok) AS linhas_api
  FROM f GROUP BY execucao
)
SELECT execucao, CAST(requisicoes AS BIGINT) AS requisicoes, CAST(falhas AS BIGINT) AS falhas,
       CASE WHEN falhas > 0 THEN 'snapshot' WHEN ruins > 0 THEN 'erro' ELSE 'api' END AS fonte,
       CAST(CASE WHEN falhas > 0 THEN (SELECT count(*) FROM clima_bruto) WHEN ruins > 0 THEN NULL
                 ELSE coalesce(linhas_api, 0) END AS BIGINT) AS linhas
FROM c
