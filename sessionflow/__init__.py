"""Clickstream sessionization on Spark.

Turns raw click messages into per-visitor sessions, replays and audits the
session feed, and runs the same logic as Structured Streaming jobs.
"""

from sessionflow.config import GAP_MS, FLUSH_MS

__all__ = ["GAP_MS", "FLUSH_MS"]
