"""Batch jobs and reports, organized by subject.

Each module provides DataFrame transformations and, for each report, a ``(spark, data_dir)`` entry
point that runs it on the raw tables in a data directory. Reports whose results can be specified
exactly have a ``.sql`` file of the same name alongside them (see :mod:`tremora.sql`).
"""
