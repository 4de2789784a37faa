"""Row-level expressions, built as Spark SQL strings.

SQL strings compose in both lambdas and join conditions, and need only one JVM call regardless of their length.
"""
