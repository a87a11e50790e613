"""Defaults shared by every job, and helpers for the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Inactivity limit: a session closes once its newest event is this old.
GAP_MS = 1_800_000
# Flush interval: each visitor's open session is published this often.
FLUSH_MS = 60_000

# Event types the event schema knows, and their ordinals in the wire enum.
EVENT_TYPES = ("PAGE_VIEW", "BUTTON_CLICK")

# Fields a raw event message may carry; `key` is tolerated and ignored.
EVENT_FIELDS = ("timestamp", "userId", "eventType", "key")

# Topic names of the message tables.
RAW_TOPIC = "clickstream-raw"
FEED_TOPIC = "clickstream-sessions"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Jobs write state, checkpoints and result tables below it, so that a lost
    executor or a restarted driver finds them again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/sessionflow/{job}/{uuid.uuid4().hex}"
