"""Structured Streaming jobs that keep the `live_*` tables up to date between refreshes.

Each job takes the lake and streaming DataFrames of source rows, and returns the started query.
When restarted on the same lake, it resumes from its checkpoint without losing or duplicating rows.

Some source rows arrive months late and the results must still be exact, so no job sets a
watermark. State grows with the number of distinct keys; `build_session` stores it in RocksDB.
"""
