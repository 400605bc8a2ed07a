"""Predefined queries over a directory of the platform's tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new
directory under ``spark.checkpoint.dir`` and return the output read back from there.

A ``<QUERY>_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written
for clarity rather than speed. The tests compare the two results.
"""
