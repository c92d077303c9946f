"""Data sources and sinks: CSV files, Parquet tables, table stores and scratch space."""
