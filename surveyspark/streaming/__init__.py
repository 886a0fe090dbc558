"""Structured Streaming jobs that keep merged tables and rates current as deliveries arrive."""
