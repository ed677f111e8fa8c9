-- Raw sales rows with numeric text that would fail staging.
WITH u AS (
  SELECT *, 'vendas_historico' AS fonte FROM canonical_historico
  UNION ALL
  SELECT *, 'vendas_recentes' AS fonte FROM canonical_recentes
), c AS (
  SELECT *, concat_ws(',',
      CASE WHEN unidades_vendidas IS NOT NULL AND NOT (regexp_full_match(unidades_vendidas, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(unidades_vendidas AS INTEGER) IS NOT NULL) THEN 'unidades_vendidas' END,
      CASE WHEN preco_unitario IS NOT NULL AND NOT regexp_full_match(preco_unitario, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN 'preco_unitario' END,
      CASE WHEN receita_brl IS NOT NULL AND NOT regexp_full_match(receita_brl, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN 'receita_brl' END
    ) AS colunas_invalidas
  FROM u
)
SELECT * FROM c WHERE colunas_invalidas <> ''
