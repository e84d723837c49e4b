"""Search across database catalogs.

The catalogs of several databases are exported as one column-level data
dictionary (one row per column of a table or view, tagged with its engine).
Searching it is a filter-and-project job in Spark, so it scales with the
number of catalogued objects rather than with round trips to each database.
"""
