"""Transformations and analytical queries.

Each module defines its DataFrame transformations first, followed by its queries. A query takes
``(spark, data_dir)`` and applies those transformations to the tables in the data directory.
"""
