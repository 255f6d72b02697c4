"""The datasets of the mart, each a function from DataFrames to a DataFrame.

Modules whose queries have an exact SQL statement of their result carry it as
a ``*_SQL`` constant (DuckDB dialect, over the feeds registered as views under
their table names); the tests compare each query with its statement.
"""
