"""Predefined queries: each takes a SparkSession and the retail data directory, and returns a DataFrame.

Queries that write tables also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds equivalent plain SQL that the tests use as a reference.
"""
