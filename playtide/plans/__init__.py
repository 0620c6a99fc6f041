"""Named queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write also take a ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` package holds reference implementations in DuckDB SQL.
"""
