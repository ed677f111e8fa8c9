-- Every distinct raw date text with its shape and parsed date.
SELECT texto,
       CASE WHEN texto IS NULL THEN NULL WHEN texto LIKE '____-__-__' THEN 'iso'
            WHEN texto LIKE '__/__/____' THEN 'br' ELSE 'outro' END AS forma,
       CASE WHEN texto LIKE '____-__-__' THEN CAST(strptime(texto, '%Y-%m-%d') AS DATE)
            WHEN texto LIKE '__/__/____' THEN CAST(strptime(texto, '%d/%m/%Y') AS DATE) END AS data,
       CAST(count(*) AS BIGINT) AS linhas
FROM (SELECT data_venda AS texto FROM canonical_historico UNION ALL SELECT data_venda FROM canonical_recentes)
GROUP BY texto
