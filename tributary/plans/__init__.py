"""Named queries over whole tables and the job entry points that run them.

A query function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
tables as ``<name>.parquet`` and returns a DataFrame. Queries that are
streaming jobs run the job to the end of the available input, into a fresh
folder under the session's ``spark.checkpoint.dir``, and return what it wrote.
"""
