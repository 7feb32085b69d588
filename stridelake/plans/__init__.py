"""End-to-end jobs. Each takes ``(spark, data_dir, ...)`` where ``data_dir``
holds the raw tables as ``<name>.parquet``, and returns a DataFrame."""
