"""Jobs: each takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Every job reads
the whole tables it needs, lazily, so Spark plans the full job at once.
"""
