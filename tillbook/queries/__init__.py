"""Query entry points: each takes a SparkSession and an input folder and returns a DataFrame.

Queries that write data take an `output` folder, which defaults to a temporary one. Where a result can be
specified exactly, a `<NAME>_SQL` constant next to the query provides a DuckDB reference implementation over
the input tables. It is written for clarity rather than scale, and the tests compare the query against it.
"""
