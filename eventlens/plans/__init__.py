"""Batch jobs, one package per domain.

In each package, ``queries`` binds the jobs to a folder of Parquet tables, and the ``.sql`` files
provide independent DuckDB reference implementations for the tests.
"""
