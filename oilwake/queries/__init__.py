"""Built-in queries, each taking a SparkSession and a data directory.

The directory holds landed downloads, configuration and exports of the stored tables, and is never
modified. Queries that write use a copy in the shared directory and return the data they read back.
``sql/`` contains independent DuckDB SQL implementations that the tests compare results against.
"""
