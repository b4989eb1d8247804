"""Data sources and sinks: CSV input files, Parquet tables, stores and databases."""
