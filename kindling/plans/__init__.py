"""Named jobs.  Each is a function of ``(spark, root)``; ``root`` holds one
Parquet file per input table (``root/<table>.parquet``)."""
