"""Spark jobs, organized into one package per domain.

In each package, the job modules operate on DataFrames and stored tables. `queries` provides
`(spark, data_dir)` entry points that run them end to end on a directory of input tables. `sql`
holds the equivalent DuckDB queries, which the tests use as a reference.
"""
