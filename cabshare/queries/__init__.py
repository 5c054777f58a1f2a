"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the tables ``taxi_trips``, ``trip_deliveries``, ``location_trips`` and
``taxi_zones`` as ``<name>.parquet``. Queries that write data use a new scratch directory on shared
storage and return the result read back from it.

Queries that can be expressed in SQL have an accompanying ``..._SQL`` constant: a brute-force
reference implementation in DuckDB SQL that the tests compare results against.
"""
