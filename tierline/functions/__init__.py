"""Row-level SQL expression helpers.

These functions take and return Spark SQL expression strings, so they work with ``selectExpr``,
``where`` and ``spark.sql``. Pass them column names and policy constants; use ``lit`` for strings
that come from data or user input.
"""
