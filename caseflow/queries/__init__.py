"""Predefined reports over a directory of the hospital's Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Where possible, an equivalent DuckDB SQL query
is defined next to the function, written for clarity rather than speed; the tests compare the two results.
"""
