"""Entry points for all jobs and reports. Each takes a Spark session and a directory of input tables.

The directory contains ``raw_orders.parquet`` and, as needed, ``order_feed``, ``order_file_lines``,
``review_decisions``, ``business_rules`` and ``branch_orders``. Queries that write output use a new directory under
``spark.checkpoint.dir``. The ``sql`` package provides equivalent DuckDB SQL to verify the results independently.
"""
