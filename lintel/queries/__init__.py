"""Predefined queries over a directory of home-sales tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that run a full
job write to a new output directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB queries where SQL can express the result, and the tests compare the two.
"""
