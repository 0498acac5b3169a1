"""Incremental jobs on Structured Streaming.

Aggregates are kept as Spark streaming state in the checkpoint folder and
published in update mode: every micro-batch appends the keys it changed to a
change log, written idempotently per batch id, so a replayed batch after a
restart overwrites its own output instead of adding to it. The current
result is the newest row of each key in the change log.
"""
