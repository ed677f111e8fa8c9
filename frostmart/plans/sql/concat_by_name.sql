-- Both sources stacked by name, values untouched.
SELECT data_venda, loja_id, cidade, cliente_id, nome_cliente, idade_cliente, genero_cliente, produto, sabor,
       unidades_vendidas, preco_unitario, receita_brl, forma_pagamento FROM vendas_historico
UNION ALL
SELECT dt_venda, id_loja, uf_cidade, id_cliente, nm_cliente, idade, genero, categoria_produto, sabor_item,
       qtd_vendida, vl_unitario, vl_total, tipo_pagamento FROM vendas_recentes
