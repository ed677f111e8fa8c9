-- Coordinates per city of geocoding run 3, with fallback coordinates.
WITH g AS (
  SELECT cidade, status_http,
         TRY_CAST(json_extract(corpo, '$.results[0].latitude') AS DOUBLE) AS lat,
         TRY_CAST(json_extract(corpo, '$.results[0].longitude') AS DOUBLE) AS lon,
         json_array_length(json_extract(corpo, '$.results')) AS n
  FROM respostas_geocodificacao WHERE execucao = 3
)
SELECT g.cidade,
       CASE WHEN g.status_http = 200 AND coalesce(g.n, 0) > 0 THEN g.lat ELSE c.latitude END AS latitude,
       CASE WHEN g.status_http = 200 AND coalesce(g.n, 0) > 0 THEN g.lon ELSE c.longitude END AS longitude,
       CASE WHEN g.status_http = 200 AND coalesce(g.n, 0) > 0 THEN 'api' ELSE 'fallback' END AS origem
FROM g LEFT JOIN coordenadas_cidades c ON g.cidade = c.cidade
