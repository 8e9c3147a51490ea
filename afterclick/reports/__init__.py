"""Read-only reports on activations, feeds and source data. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
