"""Storage layer: partitioned Parquet tables, data lake zones and scratch directories."""
