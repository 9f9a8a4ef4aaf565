"""Structured Streaming ingestion from a landing directory.

Rows can arrive months late and must still be processed, so no watermark applies and Spark's state
store would grow without bound. State is kept in tables instead, and each micro-batch merges into
them.
"""
