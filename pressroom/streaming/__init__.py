"""Structured Streaming versions of the jobs.

Every stream reads a landing folder of Parquet files with the table's
explicit schema, drops redelivered rows with streaming de-duplication, and
writes its results so that a retried micro-batch replaces its own output
instead of adding to it.  Each ``start_*`` function returns the running
query; ``read_*`` functions read the committed results back.
"""
