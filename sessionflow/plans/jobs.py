"""Batch jobs that write tables: backfills, the feed replay and upserts.

Each job writes below a folder it is given (by default a fresh folder under
the session's shared folder) and returns the written table read back, so
callers see what was stored rather than a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.config import FLUSH_MS, GAP_MS, run_dir
from sessionflow.functions.ids import stable_id
from sessionflow.functions.plan import one_by_one
from sessionflow.functions.timeunits import DAY_MS, floor_div, utc_date
from sessionflow.functions.wire import event_json, session_message
from sessionflow.operators import decode, feed, gap, tick
from sessionflow.plans.messages import decoded_once
from sessionflow.plans.visitors import publish_messages
from sessionflow.sources import store
from sessionflow.sources.tables import read_table

RAW_ORDER = ("partition", "offset")
# Events of a session that one task gathers to write its snapshots.
PART_EVENTS = 8_192


def accepted(spark: SparkSession, base_dir: str, out: str, topic: str = "raw_events") -> DataFrame:
    """Accepted events of a raw topic, decoded once; rejected messages go to ``out/quarantine``."""
    rows = decoded_once(spark, base_dir, out, topic)
    decode.quarantine_rows(rows).write.mode("overwrite").parquet(f"{out}/quarantine")
    return rows.where(F.col("outcome") == decode.ACCEPTED).select(*decode.EVENT_COLUMNS)


def tick_feed(
    events: DataFrame,
    order: Sequence[str] = RAW_ORDER,
    gap_ms: int = GAP_MS,
    flush_ms: int = FLUSH_MS,
    closed_only: bool = False,
    id_parts: Sequence[Column] = (),
) -> DataFrame:
    """The session feed the running job emits for ``events``, with messages.

    One row per emission (or per session with ``closed_only``): session_id,
    user_id, session_no, tick_ms, status, event_count, last_event_ms and
    value, the JSON message. An OPEN snapshot's message holds the first
    ``event_count`` events of the session in arrival order. Ids depend on
    ``id_parts`` too, so that sessions can be sent again under new ids.
    """
    return feed_of(tick.assign_ticks(events, order=order, gap_ms=gap_ms, flush_ms=flush_ms), order, flush_ms, closed_only, id_parts)


def feed_of(
    a: DataFrame,
    order: Sequence[str] = RAW_ORDER,
    flush_ms: int = FLUSH_MS,
    closed_only: bool = False,
    id_parts: Sequence[Column] = (),
    ticks: tuple[int, int] | None = None,
    part_events: int = PART_EVENTS,
) -> DataFrame:
    """``tick_feed`` of events that ``tick.assign_ticks`` has placed; with ``ticks`` only emissions after the first instant, up to the second."""
    if ticks:
        a = tick.between(a, *ticks, flush_ms)

    def session_id(first: Column) -> Column:
        return stable_id(F.lit("tick"), F.col("user_id"), *[first.getField(c) for c in ("arrival_ms", *order)], *id_parts)

    event = [F.col("arrival_ms"), *[F.col(c) for c in order], event_json(F.col("ts_ms"), F.col("user_id"), F.col("event_type")).alias("json")]
    if closed_only:
        sess = a.groupBy("user_id", "session_no").agg(
            F.array_sort(F.collect_list(F.struct(*event))).alias("list"),
            F.first("a0").alias("a0"),
            F.min("k_first").alias("k_first"),
            F.max("k_close").alias("k_close"),
            F.count(F.lit(1)).cast("int").alias("n"),
            F.max("ts_ms").alias("max_ts"),
        )
        rows = sess.select(
            session_id(F.col("list")[0]).alias("session_id"),
            "user_id",
            "session_no",
            (F.col("a0") + F.col("k_close") * flush_ms).alias("tick_ms"),
            F.lit("CLOSED").alias("status"),
            F.col("n").alias("event_count"),
            F.col("max_ts").alias("last_event_ms"),
            F.concat(F.lit("["), F.array_join(F.col("list")["json"], ","), F.lit("]")).alias("events"),
            F.col("list")[0]["arrival_ms"].alias("first_arrival_ms"),
            (F.col("k_close") - F.col("k_first")).alias("open_snapshots"),
        )
    else:
        parts = _session_parts(a, event, part_events).withColumn("session_id", session_id(F.col("first")))
        ticks_due = F.flatten(F.transform("due", lambda x: F.transform(
            F.sequence(x["k_first"], x["k_last"]), lambda k: F.struct(k.alias("k"), *[x[c].alias(c) for c in ("k_close", "position", "session_last_ms")])
        )))
        rows = parts.select("session_id", "user_id", "session_no", "a0", "part", "before", "items", F.inline(one_by_one(ticks_due))).select(
            "session_id",
            "user_id",
            "session_no",
            (F.col("a0") + F.col("k") * flush_ms).alias("tick_ms"),
            F.when(F.col("k") == F.col("k_close"), F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("status"),
            F.col("position").alias("event_count"),
            F.col("session_last_ms").alias("last_event_ms"),
            F.concat(
                F.lit("["), "before", F.array_join(F.slice("items", 1, F.col("position") - F.col("part") * part_events), ","), F.lit("]")
            ).alias("events"),
        )
    return rows.withColumn(
        "value", session_message(F.col("events"), F.col("last_event_ms"), F.col("status"), F.col("session_id"))
    ).drop("events")


def _session_parts(a: DataFrame, event: Sequence[Column], part_events: int) -> DataFrame:
    """Sessions in parts of ``part_events`` events, with what their snapshots need.

    Columns: user_id, session_no, part (from 0), a0, first (the session's first event), items (the part's events as JSON),
    due (the ticks at which one of them is the newest, as ranges) and before (the JSON of all earlier parts, with a comma after it).
    A part whose ticks pass a multiple of ``tick.TICK_BLOCK`` has a row for each block.

    Most sessions are one part, which stays where it was gathered. The parts of longer ones are dealt to
    tasks of their own, so that a session that hardly ever ends is not written by one task. Only there is text
    shuffled: once for each part, however many snapshots repeat it.
    """
    session = ["user_id", "session_no"]
    item = F.struct(*event, *[F.col(c) for c in tick.EMISSION_RANGE])

    def in_blocks(x: Column) -> Column:
        blocks = F.sequence(floor_div(x["k_first"], tick.TICK_BLOCK), floor_div(x["k_last"], tick.TICK_BLOCK))
        return F.transform(blocks, lambda b: F.struct(
            b.alias("block"),
            F.greatest(x["k_first"], b * tick.TICK_BLOCK).alias("k_first"),
            F.least(x["k_last"], (b + 1) * tick.TICK_BLOCK - 1).alias("k_last"),
            *[x[c].alias(c) for c in ("k_close", "position", "session_last_ms")],
        ))

    parts = a.withColumn("part", floor_div(F.col("position") - 1, part_events).cast("int")).groupBy(*session, "part").agg(
        F.array_sort(F.collect_list(item)).alias("list"), F.first("a0").alias("a0"), F.max("position").alias("reach")
    ).select(
        *session, "part", "a0", "reach",
        F.col("list")[0].alias("first"),
        F.col("list")["json"].alias("items"),
        F.flatten(F.transform(F.filter("list", lambda x: x["k_first"] <= x["k_last"]), in_blocks)).alias("due"),
    )
    own_block = F.filter("due", lambda x: x["block"] == F.col("block"))
    # The first part of a longer session is full. ``reach`` is known after the grouping only, so both sides share the latter's shuffle.
    short = parts.where(F.col("reach") < part_events).select(
        *session, "part", "a0", "first", "items", "due", F.explode(one_by_one(F.array_distinct(F.col("due")["block"]))).alias("block")
    ).select(*session, "part", "a0", "first", "items", own_block.alias("due"), F.lit("").alias("before"))

    whole = parts.where(F.col("reach") >= part_events).groupBy(*session).agg(
        F.array_sort(F.collect_list(F.struct("part", "items", "due"))).alias("parts"),
        F.min_by("first", "part").alias("first"),
        F.first("a0").alias("a0"),
    )
    dealt = F.flatten(F.transform("parts", lambda p: F.transform(
        F.array_distinct(p["due"]["block"]), lambda b: F.struct(p["part"].alias("part"), b.alias("block"))
    )))
    own = F.col("parts")[F.col("part")]
    # The empty text at the end makes the last comma.
    earlier = F.concat(F.flatten(F.slice("parts", 1, F.col("part"))["items"]), F.array(F.lit("")))
    long = whole.select(*session, "a0", "first", "parts", F.inline(one_by_one(dealt))).select(
        *session, "part", "a0", "first", own["items"].alias("items"),
        F.filter(own["due"], lambda x: x["block"] == F.col("block")).alias("due"),
        F.array_join(earlier, ",").alias("before"),
    )
    return short.unionByName(long.repartition(*session, "part"))


FEED_COLUMNS = ["session_id", "user_id", "tick_ms", "status", "event_count", "last_event_ms", "value"]


def replay_session_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the raw topic into the session feed, as the live job emits it.

    Writes the feed messages (null key, JSON value) to ``out_dir/feed`` and
    rejected input to ``out_dir/quarantine``; returns the written feed.
    """
    out = out_dir or run_dir(spark, "replay_session_feed")
    fd = tick_feed(accepted(spark, base_dir, out))
    (
        fd.select(*FEED_COLUMNS, F.lit(None).cast("binary").alias("key"))
        .write.mode("overwrite")
        .options(**store.LARGE_VALUES)
        .parquet(f"{out}/feed")
    )
    return spark.read.parquet(f"{out}/feed").select(*FEED_COLUMNS)


def backfill_closed_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One final CLOSED record per session of the whole raw topic.

    Written to ``out_dir/closed_sessions`` partitioned by close date, with
    rejected input in ``out_dir/quarantine``.
    """
    out = out_dir or run_dir(spark, "backfill_closed_sessions")
    closed = tick_feed(accepted(spark, base_dir, out), closed_only=True).select(
        "session_id",
        "user_id",
        "session_no",
        F.col("tick_ms").alias("close_ms"),
        "first_arrival_ms",
        "event_count",
        "last_event_ms",
        "open_snapshots",
        "value",
    )
    closed.withColumn("close_date", utc_date(F.col("close_ms"))).write.mode("overwrite").options(**store.LARGE_VALUES).partitionBy(
        "close_date"
    ).parquet(f"{out}/closed_sessions")
    return spark.read.parquet(f"{out}/closed_sessions").drop("close_date")


def backfill_gap_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap sessions of the whole raw topic, replacing the session table whole.

    Events are ordered by event time, then partition and offset.
    """
    out = out_dir or run_dir(spark, "backfill_gap_sessions")
    s = gap.gap_sessions(accepted(spark, base_dir, out), order=RAW_ORDER)
    s.write.mode("overwrite").parquet(f"{out}/gap_sessions")
    return spark.read.parquet(f"{out}/gap_sessions")


# Upserting the feed's session table -----------------------------------------

# Shards of a new table. More of them make a day's rewrite smaller in a large table.
SHARDS = 64


def _shard(key: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


STATE_FIELDS = ["user_id", "status", "event_count", "first_event_ms", "last_event_ms"]


def merge_feed_day(spark: SparkSession, table: str, day_messages: DataFrame, shards: int = SHARDS) -> None:
    """Merge one day's feed messages into the session table at ``table``.

    The table keeps each session's chosen body with its digest, in shards by a
    hash of the session id; ``shards`` holds for a new table, which then keeps
    its number. Days may come in any order. The merge takes the best of the
    stored body and the day's bodies by the choice rule, keeping the
    earliest emission of identical bodies; it is a maximum, so replaying a
    day changes nothing. Only shards holding the day's sessions are rewritten.
    """
    snaps = feed.readable_snapshots(day_messages)
    day = feed.distinct_bodies(snaps, *STATE_FIELDS).select(
        "session_id", "digest", "emitted_ms", "at", *STATE_FIELDS, F.col("emitted_ms").alias("first_seen_ms")
    )
    if known := store.exists(spark, table):
        old = spark.read.parquet(table).drop("shard")
        shards = old.select("shards").first()[0]
        old = old.drop("shards")
        touched = old.join(day.select("session_id").distinct(), "session_id", "left_semi")
        both = touched.unionByName(day)
    else:
        both = day
    merged_bodies = both.groupBy("session_id", "digest").agg(
        F.min(F.struct("emitted_ms", "at")).alias("e"),
        *[F.first(c).alias(c) for c in STATE_FIELDS],
        F.min("first_seen_ms").alias("seen"),
    )
    merged_bodies = merged_bodies.select(
        "session_id", "digest", F.col("e.emitted_ms").alias("emitted_ms"), F.col("e.at").alias("at"), *STATE_FIELDS,
        F.min("seen").over(Window.partitionBy("session_id")).alias("first_seen_ms"),
    )
    rank = F.struct(
        (F.col("status") == "CLOSED").alias("closed"),
        F.col("event_count"),
        F.col("last_event_ms"),
        (-F.col("emitted_ms")).alias("neg_emitted"),
        F.col("at"),
    )
    best = merged_bodies.groupBy("session_id").agg(
        F.max(F.struct(rank.alias("r"), *[F.col(c) for c in ["digest", "emitted_ms", "at", *STATE_FIELDS, "first_seen_ms"]])).alias("b")
    )
    new = best.select(
        "session_id",
        *[F.col(f"b.{c}").alias(c) for c in ["digest", "emitted_ms", "at", *STATE_FIELDS, "first_seen_ms"]],
    ).withColumn("shard", _shard("session_id", shards))
    new = new.withColumn("shards", F.lit(shards))
    if known:
        # Rewritten shards must keep the sessions this day did not touch.
        kept = spark.read.parquet(table).join(new.select("shard").distinct(), "shard", "left_semi")
        new = new.unionByName(kept.join(day.select("session_id").distinct(), "session_id", "left_anti"))
    store.overwrite_partitions(new, table, ["shard"])


def days(df: DataFrame, ms: Column) -> list[tuple[int, int]]:
    """First millisecond of each UTC day with rows, and of the day after. Filters on such a range reach the scan."""
    found = df.select(floor_div(ms, DAY_MS).alias("d")).distinct().orderBy("d").collect()
    return [(r.d * DAY_MS, (r.d + 1) * DAY_MS) for r in found]


def upsert_sessions(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the feed into a session table one UTC day at a time, in order."""
    target = table or f"{run_dir(spark, 'upsert_sessions')}/sessions"
    msgs = read_table(spark, base_dir, "session_feed")
    for start, end in days(msgs, F.unix_millis("timestamp")):
        day = F.col("timestamp").between(F.timestamp_millis(F.lit(start)), F.timestamp_millis(F.lit(end - 1)) + F.expr("INTERVAL 999 MICROSECONDS"))
        merge_feed_day(spark, target, msgs.where(day))
    return spark.read.parquet(target).select(
        "session_id", "user_id", "status", "event_count", "first_event_ms", "last_event_ms", "emitted_ms"
    )


def publish_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the event archive as keyed JSON messages to a topic folder.

    Returns the published messages read back from the folder.
    """
    target = f"{out_dir or run_dir(spark, 'publish_events')}/raw_topic"
    publish_messages(spark, base_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
