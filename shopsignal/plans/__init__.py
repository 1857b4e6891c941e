"""Batch jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module with default arguments.
The jobs never run that SQL; the tests compare the results of the two.
"""
