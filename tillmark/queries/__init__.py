"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

The directory contains ``invoice_lines.parquet`` and, for queries that need them, ``invoice_feed``,
``invoice_workbooks`` and ``invoice_csv_files``. Queries that write tables accept an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``. Monetary values are returned as doubles.

A ``*_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, not optimized
for scale. The tests check that both produce the same result.
"""
