"""Transformations that define the silver and gold tables. `cartlake.plans` handles the writes.

Functions named with a verb take DataFrames and return a DataFrame. Functions named after a table
take `(spark, source_dir)` and build that table from a directory of source or bronze tables.
"""
