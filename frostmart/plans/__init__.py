"""Table-level plans: staging, marts, warehouse refresh, quality checks, analyses, estimates and the forecast."""
