"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that modify tables use a
scratch store in the cluster's shared directory; the input directory is never written to.
"""
