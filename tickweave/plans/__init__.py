"""Runnable queries: each takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet``, and returns the result DataFrame.

Queries that write (archives, quarantines, merged tables, topics, stream
sinks) write under a fresh folder inside the session's shared checkpoint
location (``spark.checkpoint.dir``) and return what was written.
"""
