"""Data sources and sinks: schema definitions, Parquet directories, stored tables and POS databases."""
