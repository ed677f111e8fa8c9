-- The historical export with NA tokens NULL.
SELECT * FROM canonical_historico
