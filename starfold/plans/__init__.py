"""Batch jobs.

Every job takes a SparkSession, an input table directory and an optional store directory.
It reads a table from the store if an earlier job wrote it there, commits its own output
to the store, and returns its result as a DataFrame.

Each ``*_sql`` module defines the expected results of the corresponding jobs as unoptimized
DuckDB reference queries. The tests compare job output against these queries.
"""
