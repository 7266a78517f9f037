"""Data sources: Parquet tables, text files, topics and SQL databases."""
