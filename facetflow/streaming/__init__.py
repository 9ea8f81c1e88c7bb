"""Structured Streaming jobs over the tracker feed.

Append-only outputs (flattened checkout lines, de-duplicated events) use
Spark's file sink, which is exactly-once through its own metadata log.
Outputs that are aggregates or table replacements are written per
micro-batch through ``BatchLog``, which makes a replayed batch a no-op, so
stops and restarts neither lose nor double-count rows.  No job sets a
watermark: late rows are part of the result, never dropped.
"""
