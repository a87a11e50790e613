"""Inactivity-gap sessions by event time (the documented session rule).

Per visitor, events are ordered by event time and a new session starts at
the first event and at every event at least ``gap_ms`` after the previous
one; equal times never split.

Plan. Events are first cut into buckets ``floor(ts / gap_ms)``. Two events in
one bucket are less than ``gap_ms`` apart, so a bucket never contains a
session break: breaks can only fall between buckets. The job therefore

1. aggregates events per (visitor, bucket) with map-side partial
   aggregation, so a hot visitor contributes one row per bucket and task
   instead of shuffling its raw events;
2. orders each visitor's bucket rows with a window to find breaks and number
   sessions; a visitor has at most one row per bucket, so even a crawler
   holding a third of all events is a few thousand rows here;
3. aggregates bucket rows per session, on the partitioning step 2 left.

Per-event session numbers, when needed, come from joining events back to
the bucket table on (visitor, bucket); AQE splits a hot bucket of that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import EVENT_TYPES, GAP_MS
from sessionflow.functions.ids import stable_id
from sessionflow.functions.timeunits import floor_div, minus

CLICK = EVENT_TYPES[1]


def with_event_time(events: DataFrame, ts: str = "ts_ms", arrival: str = "arrival_ms") -> DataFrame:
    """Replace a missing event time by the arrival time; 0 stays 0."""
    return events.withColumn(ts, F.coalesce(F.col(ts), F.col(arrival)))


def bucket_partials(
    events: DataFrame,
    gap_ms: int = GAP_MS,
    key: str = "user_id",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Per (visitor, bucket) aggregates of events.

    Columns: key, ``bucket``, ``min_ts``, ``max_ts``, ``n``, ``clicks`` and
    ``first`` (least (ts, *order) struct).
    """
    if gap_ms <= 0:
        raise ValueError("gap_ms must be positive")
    has_type = "event_type" in events.columns
    first = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in order])
    return (
        events.where(F.col(key).isNotNull())
        .groupBy(F.col(key), floor_div(F.col(ts), gap_ms).alias("bucket"))
        .agg(
            F.min(ts).alias("min_ts"),
            F.max(ts).alias("max_ts"),
            F.count(F.lit(1)).alias("n"),
            (F.count_if(F.col("event_type") == CLICK) if has_type else F.lit(0).cast("long")).alias("clicks"),
            F.min(first).alias("first"),
        )
    )


def number_buckets(buckets: DataFrame, gap_ms: int = GAP_MS, key: str = "user_id") -> DataFrame:
    """Number a visitor's bucket rows into sessions (adds ``session_no``).

    Rows may also be whole sessions, as ``as_buckets`` gives them, which new events join, extend or bridge.
    """
    w = Window.partitionBy(key).orderBy("min_ts")
    prev_max = F.max("max_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    is_new = (prev_max.isNull() | (minus(F.col("min_ts"), prev_max) >= gap_ms)).cast("int")
    return buckets.withColumn("_new", is_new).withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_new")


def gap_buckets(
    events: DataFrame,
    gap_ms: int = GAP_MS,
    key: str = "user_id",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Per (visitor, bucket) summaries numbered into sessions."""
    return number_buckets(bucket_partials(events, gap_ms, key, ts, order), gap_ms, key)


def as_buckets(sessions: DataFrame) -> DataFrame:
    """Sessions of ``sessions_from_buckets`` as rows for ``number_buckets``; ``bucket`` is left out."""
    names = {"start_ms": "min_ts", "last_event_ms": "max_ts", "event_count": "n", "click_count": "clicks"}
    return sessions.withColumnsRenamed(names).drop("session_no", "session_id")


def sessions_from_buckets(buckets: DataFrame, key: str = "user_id", also: Sequence[str] = ()) -> DataFrame:
    """One row per session from numbered bucket rows; counts named in ``also`` are summed too."""
    return buckets.groupBy(key, "session_no").agg(
        F.min("min_ts").alias("start_ms"),
        F.max("max_ts").alias("last_event_ms"),
        F.sum("n").alias("event_count"),
        F.sum("clicks").cast("long").alias("click_count"),
        F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in also],
    )


def session_id(key: str = "user_id", order: Sequence[str] = ("seq",)) -> Column:
    """Id of a session from ``sessions_from_buckets``, derived from its first event."""
    return stable_id(F.lit("gap"), F.col(key), *[F.col("first").getField(c) for c in ("ts", *order)])


def session_rows(sessions: DataFrame, key: str = "user_id", order: Sequence[str] = ("seq",)) -> DataFrame:
    """Final session columns."""
    return sessions.select(
        key,
        "session_no",
        "start_ms",
        "last_event_ms",
        "event_count",
        "click_count",
        session_id(key, order).alias("session_id"),
    )


def gap_sessions(
    events: DataFrame,
    gap_ms: int = GAP_MS,
    key: str = "user_id",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """One row per gap session.

    Columns: key, session_no (1 for the visitor's earliest), start_ms,
    last_event_ms, event_count, click_count, session_id. ``order`` breaks ties
    between equal event times and seeds the session id.
    """
    return session_rows(sessions_from_buckets(gap_buckets(events, gap_ms, key, ts, order), key), key, order)


def assign_gap_sessions(
    events: DataFrame,
    gap_ms: int = GAP_MS,
    key: str = "user_id",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """The input events with the ``session_no`` of their gap session."""
    buckets = gap_buckets(events, gap_ms, key, ts, order).select(key, "bucket", "session_no")
    return (
        events.where(F.col(key).isNotNull())
        .withColumn("bucket", floor_div(F.col(ts), gap_ms))
        .join(buckets, [key, "bucket"])
        .drop("bucket")
    )
