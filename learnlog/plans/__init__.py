"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one parquet file per table (train_log.parquet, ...).
"""
