"""Storage layer: the landing folder, Parquet tables, model registry and experiment tracking."""
