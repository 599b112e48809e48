"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of input tables.

Queries that wrap a write job run it against scratch storage and return its output. Each module
has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
