"""Structured Streaming jobs over the observation export.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point. Sinks are idempotent per micro-batch: a batch that is
replayed after a failure replaces its own output instead of adding to it.
"""

__all__ = [
]
