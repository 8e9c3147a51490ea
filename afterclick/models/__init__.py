"""User-level prediction and scoring models. Each takes ``(spark, data_dir)``, trains on Spark and is deterministic."""
