-- Both sources deduplicated within each source, then appended.
SELECT DISTINCT * FROM canonical_historico
UNION ALL
SELECT DISTINCT * FROM canonical_recentes
