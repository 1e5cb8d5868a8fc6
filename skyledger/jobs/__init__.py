"""Batch jobs that write warehouse tables.

Each job takes a ``target`` warehouse, which defaults to a new database in the shared scratch directory
so that test runs are safe. A job's result is always read back from the tables it wrote.
"""
