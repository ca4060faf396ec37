"""Structured Streaming jobs.

Each job stores its checkpoint next to its output and writes micro-batches idempotently, so it can be stopped
and restarted at any time. Late data is always accepted, so no job sets a watermark.
"""
