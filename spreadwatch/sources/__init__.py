"""Storage layer: the landing zone, Parquet tables and shared scratch directory."""
