"""pressroom: keyed tables, change logs and message delivery on Spark.

The package turns the data work of a small publishing site (a book catalog
kept in a key/value store, auto-keyed user and record collections, comment
threads, a broadcast socket, a chat inbox and an SMS outbox) into DataFrame
and Structured Streaming jobs that scale with the data:

* ``sources``    -- explicit schemas and readers for the raw tables.
* ``functions``  -- column expressions shared by the jobs (strict dates,
                    UTC days, Base64, JSON object checks, accent folding).
* ``operators``  -- DataFrame-in, DataFrame-out building blocks
                    (replay, upsert, key assignment, validation, fan-out...).
* ``plans``      -- the named jobs: each reads the tables from a folder and
                    returns one result DataFrame.
* ``streaming``  -- the same rules as Structured Streaming queries that
                    survive restarts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
