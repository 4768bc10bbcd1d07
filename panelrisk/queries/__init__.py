"""Predefined analytical queries over a directory of tables.

Every query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` holds one
``<table>.parquet`` per table. A query that also writes files takes an ``output`` directory, and by
default creates a new one under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the reference
DuckDB SQL for the corresponding query module, which the tests use to verify the results.
"""
