-- Both exports, each field from its alias header, empty text NULL.
SELECT nullif(data_venda, '') AS data_venda, nullif(loja_id, '') AS loja_id, nullif(cidade, '') AS cidade,
       nullif(cliente_id, '') AS cliente_id, nullif(nome_cliente, '') AS nome_cliente,
       nullif(idade_cliente, '') AS idade_cliente, nullif(genero_cliente, '') AS genero_cliente,
       nullif(produto, '') AS produto, nullif(sabor, '') AS sabor, nullif(unidades_vendidas, '') AS unidades_vendidas,
       nullif(preco_unitario, '') AS preco_unitario, nullif(receita_brl, '') AS receita_brl,
       nullif(forma_pagamento, '') AS forma_pagamento
FROM vendas_historico
UNION ALL
SELECT nullif(dt_venda, ''), nullif(id_loja, ''), nullif(uf_cidade, ''), nullif(id_cliente, ''), nullif(nm_cliente, ''),
       nullif(idade, ''), nullif(genero, ''), nullif(categoria_produto, ''), nullif(sabor_item, ''),
       nullif(qtd_vendida, ''), nullif(vl_unitario, ''), nullif(vl_total, ''), nullif(tipo_pagamento, '')
FROM vendas_recentes
