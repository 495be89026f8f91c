"""Predefined queries over the bank's tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table. Queries that can
be expressed in SQL have an equivalent DuckDB reference query, and the tests compare the two results.
"""
