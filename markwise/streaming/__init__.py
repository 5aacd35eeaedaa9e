"""Structured Streaming jobs that incrementally update tables as files arrive.

A correction may arrive months after the mark it replaces, and late data must never be dropped,
so no watermark could ever evict operator state. The jobs store their state in Parquet tables
instead, and each micro-batch update is idempotent, so it can be safely replayed after a restart.
"""
