"""Storage for results: scratch space, Parquet tables with atomic commits and warehouse layers."""
