"""Batch jobs: each reads its inputs, applies operators, and stores or returns the result.

Most take a session and a ``source``: a folder of Parquet tables, or ``Inputs`` for any other arrangement.
The ``*_sql`` modules state the same results in DuckDB SQL, for the tests.
"""
