"""Batch jobs that write tables and exports.

Each entry point takes ``(spark, data_dir)``, writes its output under ``root`` and returns it as read back from storage.
Without a ``root``, it writes to a new folder under ``spark.checkpoint.dir``, which makes it a safe trial run.
"""
