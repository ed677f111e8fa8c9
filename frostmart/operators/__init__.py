"""DataFrame operators: schema reconciliation, sets, aggregates, ranking, joins, sketches and synthetic data."""
