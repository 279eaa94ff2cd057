"""Batch jobs and queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A `.sql` file next to a query holds its reference implementation in DuckDB SQL; the tests compare the results.
"""
