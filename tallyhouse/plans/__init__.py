"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data
use a new subdirectory of the session's shared directory. If a query can be expressed in SQL, the
matching ``*_sql`` module defines its DuckDB equivalent under the query's name in upper case.
"""
