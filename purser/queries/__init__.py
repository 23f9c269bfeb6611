"""Every job and report as a function of a session and a folder of Parquet tables.

The folder is only read. Jobs that write get a scratch warehouse of their own, so any of them can
be tried on an export of production data. The ``*_sql`` modules state the same results in DuckDB
SQL; the tests compare the two. They recognise NaN by its text, because DuckDB optimizes ``isnan``
away on the strength of Parquet statistics, which leave NaN out.
"""
