"""Example queries that run each job with fixed parameters, given a session and a data directory.

The data directory holds each table in :mod:`fleetglass.schemas` as ``<name>.parquet``. Jobs that
write output use a new temporary directory and return the written data. Each module has a companion
``<module>_sql`` with DuckDB reference queries for the results that can be computed exactly.
"""
