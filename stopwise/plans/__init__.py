"""Read-only queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
