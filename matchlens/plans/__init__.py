"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new scratch directory. The
``*_sql`` modules provide equivalent DuckDB reference queries, and the tests compare the results.
"""
