"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query that writes output uses a new directory under ``spark.checkpoint.dir`` and returns the
data read back from it. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use
as an independent reference.
"""
