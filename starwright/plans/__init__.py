"""Batch jobs that apply the operators to a marketplace's orders, items, customers, sellers and catalog.

Every job takes ``(spark, source)``, where ``source`` is the folder of input tables, and returns a
DataFrame. Jobs that write files also take ``output``, which defaults to a new scratch folder.
The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests to compare against.
"""
