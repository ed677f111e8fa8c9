-- Rows and header of each raw sales export.
SELECT 'vendas_historico' AS fonte, CAST(count(*) AS BIGINT) AS linhas,
       'data_venda,loja_id,cidade,cliente_id,nome_cliente,idade_cliente,genero_cliente,produto,sabor,unidades_vendidas,preco_unitario,receita_brl,forma_pagamento' AS colunas
FROM vendas_historico
UNION ALL
SELECT 'vendas_recentes', CAST(count(*) AS BIGINT),
       'id_cliente,nm_cliente,dt_venda,id_loja,uf_cidade,categoria_produto,sabor_item,qtd_vendida,vl_unitario,vl_total,tipo_pagamento,idade,genero'
FROM vendas_recentes
