"""Spark jobs and operators for a retail sales and weather warehouse."""
