"""Structured Streaming jobs.

Each job is a ``StreamJob`` that can be run continuously with ``start``. Its entry point takes ``(spark, data_dir)``,
processes all available files, stops, and returns the stored result. Calling it again with the same ``root`` resumes
from the checkpoint.
"""
