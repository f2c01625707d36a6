"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the marketplace tables as ``<name>.parquet``. Jobs that
write tables, checkpoints or models put them under the session's shared
working folder (``spark.checkpoint.dir``).
"""
