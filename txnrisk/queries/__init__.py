"""Predefined queries over a directory of input datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap a whole job run it in a fresh scratch warehouse and return its output. The ``*_sql`` modules define
equivalent DuckDB SQL, which the tests use as a reference.
"""
