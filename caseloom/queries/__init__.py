"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that run a whole job give it a new location in the shared checkpoint directory and read
their result from its output. Most queries have a ``.sql`` file of the same name alongside them: an
equivalent query in plain SQL (DuckDB dialect) that the tests use as the reference implementation.
"""
