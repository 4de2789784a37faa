"""Built-in jobs that run on the standard tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under the session's shared directory. Each module has a companion
``_sql`` module with DuckDB reference queries, which the tests use to verify the job results.
"""
