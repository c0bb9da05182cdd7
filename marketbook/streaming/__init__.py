"""Streaming jobs that consume the landed feeds and incrementally update stored tables.

Pulls can arrive days late and must still be processed, so state cannot be bounded by a watermark. It is kept in Parquet
tables partitioned by day instead of a state store, and each micro-batch merges into only the affected partitions.
Merges are idempotent and order-independent, so replaying a batch after a restart neither loses nor duplicates data.
"""
