"""Named jobs over the landed topics and tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  ``tables_dir``
holds one Parquet table per input (``device_feed.parquet``,
``user_details.parquet``, ...).  Batch jobs return a lazy DataFrame.  Streaming
jobs read their input as a stream, run their queries to the end of the
available data under a fresh folder in ``spark.checkpoint.dir``, and return
their output table.
"""
