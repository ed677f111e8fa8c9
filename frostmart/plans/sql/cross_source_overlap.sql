-- Canonical rows present in both exports, with their counts.
WITH h AS (SELECT *, count(*) AS linhas_historico FROM canonical_historico GROUP BY ALL),
     r AS (SELECT *, count(*) AS linhas_recentes FROM canonical_recentes GROUP BY ALL)
SELECT h.data_venda, h.loja_id, h.cidade, h.cliente_id, h.nome_cliente, h.idade_cliente, h.genero_cliente,
       h.produto, h.sabor, h.unidades_vendidas, h.preco_unitario, h.receita_brl, h.forma_pagamento,
       CAST(h.linhas_historico AS BIGINT) AS linhas_historico, CAST(r.linhas_recentes AS BIGINT) AS linhas_recentes
FROM h JOIN r ON h.data_venda IS NOT DISTINCT FROM r.data_venda AND h.loja_id IS NOT DISTINCT FROM r.loja_id
  AND h.cidade IS NOT DISTINCT FROM r.cidade AND h.cliente_id IS NOT DISTINCT FROM r.cliente_id
  AND h.nome_cliente IS NOT DISTINCT FROM r.nome_cliente AND h.idade_cliente IS NOT DISTINCT FROM r.idade_cliente
  AND h.genero_cliente IS NOT DISTINCT FROM r.genero_cliente AND h.produto IS NOT DISTINCT FROM r.produto
  AND h.sabor IS NOT DISTINCT FROM r.sabor AND h.unidades_vendidas IS NOT DISTINCT FROM r.unidades_vendidas
  AND h.preco_unitario IS NOT DISTINCT FROM r.preco_unitario AND h.receita_brl IS NOT DISTINCT FROM r.receita_brl
  AND h.forma_pagamento IS NOT DISTINCT FROM r.forma_pagamento
