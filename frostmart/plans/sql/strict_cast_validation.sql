-- Valid, NULL and invalid numeric cells before staging.
WITH u AS (SELECT unidades_vendidas, preco_unitario, receita_brl FROM canonical_historico
           UNION ALL SELECT unidades_vendidas, preco_unitario, receita_brl FROM canonical_recentes)
SELECT 'unidades_vendidas' AS coluna,
       CAST(count(*) FILTER (WHERE regexp_full_match(unidades_vendidas, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(unidades_vendidas AS INTEGER) IS NOT NULL) AS BIGINT) AS validos,
       CAST(count(*) FILTER (WHERE unidades_vendidas IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE unidades_vendidas IS NOT NULL AND NOT (regexp_full_match(unidades_vendidas, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(unidades_vendidas AS INTEGER) IS NOT NULL)) AS BIGINT) AS invalidos
FROM u
UNION ALL
SELECT 'preco_unitario',
       count(*) FILTER (WHERE regexp_full_match(preco_unitario, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')),
       count(*) FILTER (WHERE preco_unitario IS NULL),
       count(*) FILTER (WHERE preco_unitario IS NOT NULL AND NOT regexp_full_match(preco_unitario, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'))
FROM u
UNION ALL
SELECT 'receita_brl',
       count(*) FILTER (WHERE regexp_full_match(receita_brl, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')),
       count(*) FILTER (WHERE receita_brl IS NULL),
       count(*) FILTER (WHERE receita_brl IS NOT NULL AND NOT regexp_full_match(receita_brl, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'))
FROM u
