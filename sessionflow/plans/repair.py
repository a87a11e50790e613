"""Hold a captured session feed against its input topic, and put it right.

Outages of the live job leave sessions that were cut, joined, repeated or never closed, under
ids that change within a visit. So sessions are compared by their visitor and events, not by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.config import FLUSH_MS, GAP_MS, run_dir
from sessionflow.functions.timeunits import floor_div
from sessionflow.operators import feed, tick
from sessionflow.plans.jobs import RAW_ORDER, accepted, tick_feed
from sessionflow.sources import store
from sessionflow.sources.tables import read_table

# What the live job read and sent.
INPUT, OUTPUT = "trial_events", "trial_feed"


# Repair ---------------------------------------------------------------------------------


def repairs(sent: DataFrame, right: DataFrame) -> DataFrame:
    """What to publish and what to retract so that consumers hold exactly the ``right`` sessions.

    ``sent`` holds the latest state of each session id, ``right`` the final records, each with the
    digest ``same`` of its events. Equal sessions pair one to one, in order of close time and id; an OPEN one
    has no partner.
    """
    final = F.when(F.col("status") == "CLOSED", F.col("same")).otherwise(F.concat(F.lit("open "), "session_id"))
    sent = sent.withColumn("same", final)
    place = F.row_number().over(Window.partitionBy("user_id", "same").orderBy("session_id"))
    sent = sent.select(
        "user_id", "same", place.alias("place"), "session_id", F.struct("event_count", "last_event_ms").alias("sent")
    )
    place = F.row_number().over(Window.partitionBy("user_id", "same").orderBy("tick_ms", "session_id"))
    right = right.select(
        "user_id", "same", place.alias("place"), F.struct("tick_ms", "event_count", "last_event_ms", "value").alias("right")
    )
    missing = F.col("sent").isNull()
    apart = right.join(sent, ["user_id", "same", "place"], "full").where(missing | F.col("right").isNull())
    return apart.select(
        F.when(missing, "publish").otherwise("retract").alias("action"),
        "user_id",
        "session_id",
        F.col("right.tick_ms").alias("close_ms"),
        F.coalesce("right.event_count", "sent.event_count").cast("long").alias("event_count"),
        F.coalesce("right.last_event_ms", "sent.last_event_ms").alias("last_event_ms"),
        F.col("right.value").alias("value"),
    )


def repair_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish final records that outages lost or garbled, and retract wrong ones.

    Messages go to ``out_dir/feed``, retracted ids to ``out_dir/retracted``. New ids depend on how far the
    feed had come: a repair that is run again sends copies, which consumers know to ignore, and a later
    repair never uses an id again.
    """
    out = out_dir or run_dir(spark, "repair_feed")
    messages = read_table(spark, base_dir, OUTPUT)
    count, last = messages.agg(F.count("*"), F.coalesce(F.max(F.unix_micros("timestamp")), F.lit(0))).first()
    snaps = feed.readable_snapshots(messages).withColumn("same", feed.same_events(F.col("events")))
    ids = [F.lit("repair"), F.lit(count), F.lit(last)]
    closed = tick_feed(accepted(spark, base_dir, out, INPUT), closed_only=True, id_parts=ids)
    events = F.from_json("value", f"events {feed.EVENT_ARRAY}")["events"]
    right = store.written(closed, f"{out}/closed_sessions").withColumn("same", feed.same_events(events))
    found = store.written(repairs(feed.latest_state(snaps, "same"), right), f"{out}/repairs")
    publish = F.col("action") == "publish"
    found.where(publish).select(F.lit(None).cast("binary").alias("key"), "value").write.mode("overwrite").parquet(f"{out}/feed")
    found.where(~publish).select("session_id").write.mode("overwrite").parquet(f"{out}/retracted")
    return found


# Reconciliation ---------------------------------------------------------------------------

_MEASURES = ["replay_events", "feed_sessions", "feed_events", "lost_events", "extra_events", "replay_messages", "feed_messages"]
_TIMES = ["first_arrival_ms", "replay_close_ms", "feed_close_ms"]
_PLACE = ["user_id", "session_no"]


def _replayed(events: DataFrame, end_ms: int) -> DataFrame:
    """Events that the rule's feed shows by ``end_ms``, with the number of messages in which each is the newest."""
    a = tick.assign_ticks(events, order=RAW_ORDER).withColumn("k_end", floor_div(F.lit(end_ms) - F.col("a0"), FLUSH_MS))
    newest = F.greatest(F.least("k_last", "k_end") - F.col("k_first") + 1, F.lit(0))
    close = F.when(F.col("k_close") <= F.col("k_end"), F.col("a0") + F.col("k_close") * FLUSH_MS)
    return a.where(F.col("k_first") <= F.col("k_end")).select(
        *_PLACE, "arrival_ms", "ts_ms", "event_type", "k_close", newest.alias("messages"), close.alias("close_ms")
    )


def _sent_sessions(messages: DataFrame) -> DataFrame:
    """Per session id: its messages, first message, first CLOSED message, and its latest state with the events."""
    plain = F.transform("events", lambda e: F.struct(e["timestamp"].alias("ts_ms"), e["eventType"].alias("event_type")))
    best = F.max_by(F.struct("user_id", plain.alias("events")), F.struct(feed.progress(), feed.emission_key()))
    return feed.readable_snapshots(messages).groupBy("session_id").agg(
        F.count("*").alias("feed_messages"),
        F.min("emitted_ms").alias("first_ms"),
        F.min(F.when(F.col("status") == "CLOSED", F.col("emitted_ms"))).alias("feed_close_ms"),
        best.alias("best"),
    ).select("session_id", "feed_messages", "first_ms", "feed_close_ms", "best.*")


def _in_replayed(sent: DataFrame, sessions: DataFrame) -> DataFrame:
    """``sent`` with ``session_no``: the visitor's last replayed session begun by the id's first message, or null."""
    starts = sessions.select("user_id", F.col("first_arrival_ms").alias("at"), "session_no")
    both = starts.unionByName(sent.withColumnRenamed("first_ms", "at"), allowMissingColumns=True)
    # Of equal times the replayed session comes first: its id is null.
    by_time = Window.partitionBy("user_id").orderBy("at", F.col("session_id").asc_nulls_first())
    last = F.last("session_no", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("session_no", last).where(F.col("session_id").isNotNull())


def reconciled(events: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Per replayed session of ``events``, what the feed ``messages`` lost, repeated or added.

    Every part is a table of partial sums by visitor and session, so one grouping ends it. Feed sessions that
    began before any replayed one stand under a null session.
    """
    end_ms = messages.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    replay = store.written(_replayed(events, end_ms or 0), f"{out}/replayed_events")
    sessions = replay.groupBy(*_PLACE).agg(
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.count("*").alias("replay_events"),
        F.sum("messages").alias("replay_messages"),
        F.max_by("close_ms", "k_close").alias("replay_close_ms"),
    )
    sessions = store.written(sessions, f"{out}/replayed_sessions")
    sent = store.written(_in_replayed(_sent_sessions(messages), sessions), f"{out}/sent_sessions")

    event = ["ts_ms", "event_type"]
    there = sent.select(*_PLACE, F.inline("events")).groupBy(*_PLACE, *event).agg(F.count("*").alias("sent"))
    here = replay.groupBy(*_PLACE, *event).agg(F.count("*").alias("own"))
    difference = F.coalesce(F.sum("own"), F.lit(0)) - F.coalesce(F.sum("sent"), F.lit(0))
    differences = (
        here.unionByName(there, allowMissingColumns=True).groupBy(*_PLACE, *event).agg(difference.alias("d"))
        .select(*_PLACE, F.greatest("d", F.lit(0)).alias("lost_events"), F.greatest(-F.col("d"), F.lit(0)).alias("extra_events"))
    )
    of_ids = sent.select(
        *_PLACE, "feed_messages", "feed_close_ms", F.lit(1).alias("feed_sessions"), F.size("events").alias("feed_events")
    )
    parts = sessions.unionByName(of_ids, allowMissingColumns=True).unionByName(differences, allowMissingColumns=True)
    return parts.groupBy(*_PLACE).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _MEASURES],
        *[F.min(c).alias(c) for c in _TIMES],
    ).select(
        "user_id", "first_arrival_ms", *_MEASURES, "replay_close_ms", "feed_close_ms"
    )


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the live job lost or repeated, session by session, against a replay of its topic."""
    out = run_dir(spark, "feed_reconciliation")
    return reconciled(accepted(spark, base_dir, out, INPUT), read_table(spark, base_dir, OUTPUT), out)
