"""Storage layer: Parquet tables, text files, a relational warehouse and shared scratch space."""
