"""DataFrame operators, grouped by topic.

Each function takes DataFrames and column names and returns a DataFrame; none
of them reads a path or knows a table by name.
"""
