"""Structured Streaming versions of the ingest and the running rollups.

Sources are file streams with declared schemas; progress and aggregation
state live in checkpoint folders, so a stopped job restarts where it left
off without losing or repeating rows.
"""
