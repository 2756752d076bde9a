"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new scratch folder; use ``risecast.plans`` and
``risecast.streaming`` to write the same output to a folder of your choice.

A ``NAME_SQL`` constant is the DuckDB reference implementation of the query ``name``, over views
named after the tables. It favours clarity over speed, and the tests compare the query against it.
"""
