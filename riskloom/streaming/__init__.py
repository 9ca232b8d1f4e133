"""Structured Streaming jobs that incrementally update stored tables from logs and change feeds.

Records can arrive months late and must never be dropped, so the jobs use no watermarks. Long-term
state is persisted to tables in shared storage, where late records can still be matched against it.
"""
