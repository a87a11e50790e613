"""Read the session feed as its consumers do.

The feed is delivered at least once: copies of a message share the exact
body bytes, and unchanged OPEN snapshots of later minutes repeat a body too.
Bodies are therefore identified by a SHA-256 digest of their bytes, which
keeps shuffles small even though each snapshot carries its whole event list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import EVENT_TYPES
from sessionflow.functions.plan import computed_once
from sessionflow.functions.timeunits import message_ms

EVENT_ARRAY = "array<struct<timestamp:bigint,userId:string,eventType:string>>"
CLICK = EVENT_TYPES[1]


def parse_feed(messages: DataFrame) -> DataFrame:
    """Add the decoded snapshot fields to captured feed messages.

    Adds ``emitted_ms``, ``digest`` (of the body bytes, null for an empty or
    null body), ``readable`` and, for readable bodies, ``session_id``,
    ``status``, ``last_event_ms``, ``events`` (typed array), ``event_count``,
    ``user_id`` (first event's), ``first_event_ms`` and ``click_count``.
    """
    text = F.col("value").cast("string")
    v = F.when(F.is_valid_utf8(text), F.try_parse_json(text))
    m = messages.withColumn("emitted_ms", message_ms(F.col("timestamp"))).withColumn("_v", v)
    events = F.try_variant_get(F.col("_v"), "$.events", EVENT_ARRAY)
    last = F.try_variant_get(F.col("_v"), "$.lastEventTimestamp", "long")
    status = F.try_variant_get(F.col("_v"), "$.status", "string")
    sid = F.try_variant_get(F.col("_v"), "$.id", "string")
    m = m.select(
        "*",
        events.alias("events"),
        last.alias("last_event_ms"),
        status.alias("status"),
        sid.alias("session_id"),
    ).drop("_v")
    m = computed_once(m, "events", "last_event_ms", "status", "session_id")
    readable = (
        F.col("events").isNotNull()
        & F.col("last_event_ms").isNotNull()
        & F.col("status").isNotNull()
        & F.col("session_id").isNotNull()
    )
    non_empty = F.col("value").isNotNull() & (F.length(F.col("value")) > 0)
    return m.select(
        "*",
        F.when(non_empty, F.sha2(F.col("value"), 256)).alias("digest"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.size("events").alias("event_count"),
        F.col("events")[0]["userId"].alias("user_id"),
        F.col("events")[0]["timestamp"].alias("first_event_ms"),
        F.size(F.filter("events", lambda e: e["eventType"] == CLICK)).alias("click_count"),
    )


SNAPSHOT_COLUMNS = [
    "partition",
    "offset",
    "emitted_ms",
    "session_id",
    "status",
    "last_event_ms",
    "event_count",
    "user_id",
    "first_event_ms",
    "click_count",
]


def readable_snapshots(messages: DataFrame) -> DataFrame:
    """Readable feed messages only, with their decoded fields."""
    return parse_feed(messages).where(F.col("readable"))


def emission_key() -> Column:
    """Order of copies: message time, then partition, then offset."""
    return F.struct(F.col("emitted_ms"), F.col("partition"), F.col("offset"))


def distinct_bodies(snapshots: DataFrame, *keep: str) -> DataFrame:
    """One row per (session, body): the earliest copy and the given fields."""
    first = F.struct(emission_key().alias("at"), *[F.col(c) for c in keep])
    return (
        snapshots.groupBy("session_id", "digest")
        .agg(F.min(first).alias("b"), F.count(F.lit(1)).alias("copies"))
        .select(
            "session_id",
            "digest",
            "copies",
            F.col("b.at.emitted_ms").alias("emitted_ms"),
            F.col("b.at").alias("at"),
            *[F.col(f"b.{c}").alias(c) for c in keep],
        )
    )


def progress() -> Column:
    """Order of a session's snapshots by how far it had come.

    A CLOSED one is furthest; then the one with most events; then the greatest
    last event time; then the earliest emission.
    """
    return F.struct(
        (F.col("status") == "CLOSED").alias("closed"),
        F.col("event_count"),
        F.col("last_event_ms"),
        (-F.col("emitted_ms")).alias("neg_emitted"),
    )


def choose_latest(bodies: DataFrame, *more: str) -> DataFrame:
    """Each session's most advanced snapshot from distinct bodies, with the columns ``more``."""
    fields = ["user_id", "status", "event_count", "first_event_ms", "last_event_ms", "emitted_ms", *more]
    best = F.max(F.struct(progress().alias("r"), F.col("at"), *[F.col(c) for c in fields]))
    return bodies.groupBy("session_id").agg(best.alias("best")).select(
        "session_id", *[F.col(f"best.{c}").alias(c) for c in fields]
    )


LATEST_FIELDS = ["user_id", "status", "event_count", "first_event_ms", "last_event_ms"]


def latest_state(snapshots: DataFrame, *more: str) -> DataFrame:
    """The chosen snapshot of every session (``latest_session_state`` rule)."""
    return choose_latest(distinct_bodies(snapshots, *LATEST_FIELDS, *more), *more)


def same_events(events: Column) -> Column:
    """A digest that two event lists share exactly if they hold the same events, in any order.

    Events are the same if their time and type are; repeats count.
    """
    plain = F.transform(events, lambda e: F.struct(e["timestamp"].alias("t"), e["eventType"].alias("e")))
    return F.sha2(F.to_json(F.array_sort(plain)), 256)
