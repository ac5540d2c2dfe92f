"""Named queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. The ``*_sql`` modules hold equivalent DuckDB reference queries for the tests.
"""
