"""Built-in queries. Each takes a SparkSession and a flight data directory and returns a DataFrame.

Queries that can be expressed in SQL have an equivalent ``<NAME>_SQL`` constant, written in DuckDB's
dialect against views named after the tables. The tests compare the results of the two.
"""
