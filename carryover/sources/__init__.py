"""Data sources and sinks: drop folder files, Parquet tables and databases."""
