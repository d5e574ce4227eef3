"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``{data_dir}/{table}.parquet``) and returns the job's DataFrame."""
