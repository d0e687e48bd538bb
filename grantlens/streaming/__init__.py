"""Structured Streaming jobs over the audit trail and the access-request feed.

Sources are folders where new Parquet files land; every job keeps its
progress in a checkpoint folder so it can stop and resume without repeating
or losing input, and sinks are appended idempotently by key.
"""
