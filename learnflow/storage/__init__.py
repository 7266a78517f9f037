"""Storage layer: keyed Parquet tables, the raw archive and shared working directories."""
