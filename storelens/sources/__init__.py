"""Scans and sinks: export tables, delivered CSV export files and Parquet outputs."""
