"""Predefined reports that configure the operators with the shop's pages, campaigns and dates.

Each report takes a Spark session and a data location and returns a DataFrame. Reports expressible
in SQL have an independent DuckDB implementation in ``sql/`` that the tests compare against.
"""
