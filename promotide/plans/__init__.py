"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each ``<name>_sql`` module is a DuckDB SQL reference implementation of ``<name>``, used by the tests.
"""
