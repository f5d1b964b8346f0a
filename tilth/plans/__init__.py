"""Batch jobs, organised by subject area.

In each package, ``jobs`` contains the entry points, which read a data directory and write results.
The other modules contain pure DataFrame transformations. ``sql`` provides equivalent DuckDB
queries that the tests use as a reference.
"""
