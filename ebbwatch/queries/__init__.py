"""Predefined queries over a folder of source tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Everything is derived from
the source tables, so no job needs to run first. Queries that run a job write to a scratch store.
"""
