"""Preconfigured runs of every library job over a snapshot directory: ``plan(spark, data_dir) -> DataFrame``.

A plan reads the snapshot's tables, runs a job with fixed settings and returns the result. Jobs that write use
their own table in the shared directory, so the snapshot is never modified. Plans with exact results have a
DuckDB reference query in an adjacent ``.sql`` file of the same name, and the tests compare the two.
"""
