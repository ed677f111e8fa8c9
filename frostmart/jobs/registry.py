"""Every job by name, for the command line and for callers that pick jobs at run time.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.
"""

from frostmart.jobs import estimates, ingest, sales, weather

JOBS = {
    "stage_sales": sales.stage_sales_job,
    "stage_weather": sales.stage_weather_job,
    "mart_daily_store_weather": sales.mart_daily_store_weather_job,
    "mart_flavor_temperature": sales.mart_flavor_temperature_job,
    "mart_customers": sales.mart_customers_job,
    "sales_with_weather": sales.sales_with_weather,
    "revenue_by_city": sales.revenue_by_city,
    "revenue_vs_temperature": sales.revenue_vs_temperature,
    "avg_revenue_by_band_store": sales.avg_revenue_by_band_store,
    "revenue_by_band": sales.revenue_by_band,
    "temperature_band_custom": sales.temperature_band_custom,
    "revenue_city_band_pivot": sales.revenue_city_band_pivot,
    "top_city_on_hot_days": sales.top_city_on_hot_days,
    "store_rank_comparison": sales.store_rank_comparison,
    "temperature_effect_by_store": sales.temperature_effect_by_store,
    "hot_day_uplift_by_store": sales.hot_day_uplift_by_store,
    "sorted_store_days": sales.sorted_store_days,
    "top_flavors_by_band": sales.top_flavors_by_band,
    "top_flavor_overall": sales.top_flavor_overall,
    "product_mix_by_band": sales.product_mix_by_band,
    "top_customers": sales.top_customers,
    "high_ticket_customers": sales.high_ticket_customers,
    "ticket_by_payment": sales.ticket_by_payment,
    "average_ticket_by_group": sales.average_ticket_by_group,
    "store_loyalty": sales.store_loyalty,
    "top_flavor_by_store": sales.top_flavor_by_store,
    "ticket_by_customer_store": sales.ticket_by_customer_store,
    "favorite_store_per_customer": sales.favorite_store_per_customer,
    "row_counts_by_group": sales.row_counts_by_group,
    "distinct_customers_by_store_day": sales.distinct_customers_by_store_day,
    "units_revenue_by_group": sales.units_revenue_by_group,
    "value_counts_by_column": sales.value_counts_by_column,
    "flagged_sales": sales.flagged_sales,
    "unknown_payment_sales": sales.unknown_payment_sales,
    "line_revenue_check": sales.line_revenue_check,
    "missing_values_by_column": sales.missing_values_by_column,
    "store_calendar_grid": sales.store_calendar_grid,
    "daily_store_revenue_with_zero_days": sales.daily_store_revenue_with_zero_days,
    "weather_coverage_gaps": sales.weather_coverage_gaps,
    "customer_name_conflicts": sales.customer_name_conflicts,
    "store_city_conflicts": sales.store_city_conflicts,
    "late_arriving_sales": sales.late_arriving_sales,
    "store_day_anomalies": estimates.store_day_anomalies,
    "dedup_reconciliation": ingest.dedup_reconciliation_job,
    "sales_quality_profile": ingest.sales_quality_profile_job,
    "csv_scan_raw": ingest.csv_scan_raw_job,
    "csv_scan_mapped": ingest.csv_scan_mapped_job,
    "csv_scan_positional": ingest.csv_scan_positional_job,
    "csv_scan_aliases": ingest.csv_scan_aliases_job,
    "union_sources": ingest.union_sources_job,
    "concat_by_name": ingest.concat_by_name_job,
    "dedup_exact": ingest.dedup_exact_job,
    "raw_date_shapes": ingest.raw_date_shapes_job,
    "lenient_age_parse": ingest.lenient_age_parse_job,
    "strict_cast_validation": ingest.strict_cast_validation_job,
    "cross_source_overlap": ingest.cross_source_overlap_job,
    "weather_key_conflicts": ingest.weather_key_conflicts_job,
    "table_overwrite": ingest.table_overwrite_job,
    "geocode_cities": weather.geocode_cities_job,
    "weather_fetch_parse": weather.weather_fetch_parse_job,
    "weather_source_with_fallback": weather.weather_source_with_fallback_job,
    "weather_quarantine": weather.weather_quarantine_job,
    "invalid_numeric_rows": ingest.invalid_numeric_rows_job,
    "load_raw_sales": ingest.load_raw_sales_job,
    "load_raw_weather": weather.load_raw_weather_job,
    "drift_audit": ingest.drift_audit_job,
    "schema_diff": ingest.schema_diff_job,
    "transpose_preview": sales.transpose_preview,
    "sales_csv_export": ingest.sales_csv_export_job,
    "apply_schema_drift_export": ingest.apply_schema_drift_export_job,
    "merge_recent_into_staging": ingest.merge_recent_into_staging_job,
    "weather_snapshot_write": weather.weather_snapshot_write_job,
    "approx_distinct_customers_by_store": sales.approx_distinct_customers_by_store,
    "approx_revenue_quantiles_by_band": sales.approx_revenue_quantiles_by_band,
    "approx_top_flavor_pairs": estimates.approx_top_flavor_pairs,
    "revenue_forecast_from_weather": estimates.revenue_forecast_from_weather,
    "customer_segments": estimates.customer_segments,
    "generate_sales": estimates.generate_sales,
    "generate_customers": estimates.generate_customers,
    "customer_retention_by_store": sales.customer_retention_by_store,
    "heat_effect_overall": sales.heat_effect_overall,
    "customer_profiles": sales.customer_profiles,
    "customers_by_period": sales.customers_by_period,
    "city_spelling_repair": sales.city_spelling_repair,
    "complete_city_weather": weather.complete_city_weather_job,
    "column_mapping_candidates": ingest.column_mapping_candidates_job,
}
