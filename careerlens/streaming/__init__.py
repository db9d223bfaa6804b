"""Structured Streaming jobs over the line intake.

Lines arrive as Parquet batches of the intake table (``LINES_SCHEMA``) in a
landing folder.  Every job keeps its progress and state in a checkpoint
folder, so it can be stopped and restarted without losing or repeating a
line; sinks are either Spark's exactly-once file sink or an upsert log
written per micro-batch id (a replayed batch overwrites its own folder).
"""

__all__ = [
]
