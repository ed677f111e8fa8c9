-- Distinct rows of the historical export, values as given.
SELECT DISTINCT * FROM vendas_historico
