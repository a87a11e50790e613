"""Batch readers for the clickstream tables.

Every reader takes the folder holding the tables; nothing here names a
location. Columns are pruned and filters pushed down by the Parquet scan, so
callers should select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.timeunits import message_ms, ntz_to_ms

# Schema of a message-queue capture, as the queue's source returns it.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
VISITOR_EVENT_SCHEMA = "seq BIGINT, arrival_ms BIGINT, ts_ms BIGINT, user_id STRING, event_type STRING"
GROUP_OFFSET_SCHEMA = (
    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_ts TIMESTAMP"
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, base_dir: str, name: str = "raw_events") -> DataFrame:
    """A captured topic with ``arrival_ms``, the message time in whole ms."""
    return read_table(spark, base_dir, name).withColumn("arrival_ms", message_ms(F.col("timestamp")))


def read_visitor_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visitor_events")


def read_group_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "group_offsets")


def read_shared_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared event table in the working event form.

    ``user_id`` becomes decimal text, ``ts_ms`` the UTC epoch milliseconds of
    ``ts`` (truncated from microseconds), ``seq`` the event id.
    """
    ev = read_table(spark, base_dir, "events")
    return ev.select(
        F.col("event_id").alias("seq"),
        ntz_to_ms(F.col("ts")).alias("ts_ms"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("event_type"),
    )
