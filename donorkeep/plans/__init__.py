"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write files accept an ``output_dir``, which defaults to the application's scratch directory.
A query may have an accompanying ``.sql`` file of the same name, containing a DuckDB reference implementation
that the tests compare it against.
"""
