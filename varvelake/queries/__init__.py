"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of source feeds.

Queries that write layers use a temporary lake under ``spark.checkpoint.dir``. To persist the
layers, call the job in ``varvelake.plans`` with your own output paths.

Queries that can be expressed in SQL are paired with an equivalent DuckDB statement. Tests use it
as a naive, single-node reference implementation to validate the Spark job.
"""
