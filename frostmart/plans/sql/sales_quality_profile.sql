-- Planted-defect counts per source.
SELECT 'vendas_historico' AS fonte, CAST(count(*) AS BIGINT) AS total_linhas,
       CAST(count(*) FILTER (WHERE data_venda LIKE '__/__/____') AS BIGINT) AS datas_formato_br,
       CAST(count(*) FILTER (WHERE genero_cliente IS NULL) AS BIGINT) AS genero_faltando,
       CAST(count(*) FILTER (WHERE idade_cliente IS NULL) AS BIGINT) AS idade_faltando,
       CAST(count(*) FILTER (WHERE TRY_CAST(unidades_vendidas AS INTEGER) > 50) AS BIGINT) AS outliers_suspeitos
FROM canonical_historico
UNION ALL
SELECT 'vendas_recentes', count(*), count(*) FILTER (WHERE data_venda LIKE '__/__/____'),
       count(*) FILTER (WHERE genero_cliente IS NULL), count(*) FILTER (WHERE idade_cliente IS NULL),
       count(*) FILTER (WHERE TRY_CAST(unidades_vendidas AS INTEGER) > 50)
FROM canonical_recentes
