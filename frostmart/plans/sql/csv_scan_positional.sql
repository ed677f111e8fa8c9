-- The recent export bound by position to canonical names.
SELECT id_cliente AS data_venda, nm_cliente AS loja_id, dt_venda AS cidade, id_loja AS cliente_id,
       uf_cidade AS nome_cliente, categoria_produto AS idade_cliente, sabor_item AS genero_cliente,
       qtd_vendida AS produto, vl_unitario AS sabor, vl_total AS unidades_vendidas,
       tipo_pagamento AS preco_unitario, idade AS receita_brl, genero AS forma_pagamento
FROM vendas_recentes
