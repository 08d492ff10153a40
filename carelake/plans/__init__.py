"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame."""
