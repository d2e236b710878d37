"""Batch jobs.

Every job is a function of ``(spark, input_dir)`` that returns its result as a DataFrame. The
optional ``warehouse`` is the directory for the tables that jobs write and share; see ``Workspace``.

Each ``*_sql`` module contains DuckDB SQL reference implementations of the corresponding jobs.
The tests compare their results with Spark's.
"""
