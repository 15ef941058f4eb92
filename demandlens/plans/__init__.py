"""Runnable jobs. Each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the five raw inputs as ``<name>.parquet``. Jobs that write
staged or curated tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` unless a folder is passed.
"""
