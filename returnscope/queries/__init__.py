"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<name>.parquet`` per input table. Queries that write files
use a new directory under ``spark.checkpoint.dir``; call the jobs in ``returnscope.plans``
to choose the output directory. Each ``<name>_sql`` module provides reference DuckDB SQL
for the ``<name>`` module, and the tests compare their results.
"""
