"""Spark SQL expression builders shared across reports and jobs."""
