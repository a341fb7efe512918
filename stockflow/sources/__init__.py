"""Scans and sinks: Parquet tables, inventory CSV files, JSON records and the
order-history log."""
