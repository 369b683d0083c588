"""Streaming jobs that incrementally update tables from the sittings and corrections streams.

A result or its duplicate may arrive months late and must still be counted exactly once. No watermark
could safely evict it, so a state store would grow without bound and cost a lookup per row. These jobs
store their state in Parquet tables instead, updated in ``foreachBatch`` with batch joins and
aggregations. Results are independent of batch boundaries, arrival order and restarts.
"""
