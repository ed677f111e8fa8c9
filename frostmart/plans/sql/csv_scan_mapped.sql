-- The recent export bound by name to canonical columns.
SELECT * FROM canonical_recentes
