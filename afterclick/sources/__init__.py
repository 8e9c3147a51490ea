"""I/O for input tables, day-partitioned and keyed Parquet tables, text exports and working directories."""
