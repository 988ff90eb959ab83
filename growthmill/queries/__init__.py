"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that publish tables write to a scratch warehouse and return the data read back from it. Each
``*_sql`` module provides a DuckDB SQL reference implementation of the corresponding query module,
which the tests compare against.
"""
