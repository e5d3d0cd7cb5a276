"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that also write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with independent DuckDB SQL
reference implementations, which the tests compare with the Spark results.
"""
