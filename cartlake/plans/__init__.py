"""Batch jobs that write tables: CSV ingestion, layer builds, and full and incremental refreshes.

Entry points that take `(spark, source_dir, root=None)` run a job on a Parquet source and return
a report of what was written. If `root` is omitted, they use a new scratch folder.
"""
