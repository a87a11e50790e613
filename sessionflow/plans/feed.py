"""Consumer-side queries over the captured session feed (``session_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.selection import lower_median_ms
from sessionflow.functions.timeunits import HOUR_MS, floor_to
from sessionflow.operators import feed
from sessionflow.plans.sqlparts import duck_feed_cte
from sessionflow.sources.tables import read_table

# Close latency above which a session counts as closed late (31 minutes).
LATE_CLOSE_MS = 1_860_000


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_feed")


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.readable_snapshots(messages(spark, base_dir))


def decode_session_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable feed messages as typed snapshot rows, copies included."""
    return snapshots(spark, base_dir).select(*feed.SNAPSHOT_COLUMNS)


DECODE_SESSION_FEED_SQL = f"""
WITH {duck_feed_cte()}
SELECT partition, "offset", emitted_ms, session_id, status, last_event_ms, event_count, user_id,
       first_event_ms, click_count
FROM snap
"""


def feed_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per distinct non-empty body: its earliest copy."""
    p = feed.parse_feed(messages(spark, base_dir)).where(F.col("digest").isNotNull())
    first = F.struct(
        feed.emission_key().alias("at"), F.col("session_id"), F.col("status"), F.col("event_count"), F.col("readable")
    )
    g = p.groupBy("digest").agg(F.min(first).alias("f"))
    ok = F.col("f.readable")
    return g.select(
        F.col("f.at.partition").alias("partition"),
        F.col("f.at.offset").alias("offset"),
        F.col("f.at.emitted_ms").alias("emitted_ms"),
        F.when(ok, F.col("f.session_id")).alias("session_id"),
        F.when(ok, F.col("f.status")).alias("status"),
        F.when(ok, F.col("f.event_count")).alias("event_count"),
    )


FEED_DEDUPE_SQL = f"""
WITH {duck_feed_cte()},
r AS (SELECT fd.*, row_number() OVER (PARTITION BY value ORDER BY emitted_ms, partition, "offset") AS rk
      FROM fd WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT partition, "offset", emitted_ms, CASE WHEN readable THEN session_id END AS session_id,
       CASE WHEN readable THEN status END AS status,
       CASE WHEN readable THEN CAST(len(events) AS INTEGER) END AS event_count
FROM r WHERE rk = 1
"""

_CHOSEN_SQL = """
bodies AS (
  SELECT session_id, value, min(emitted_ms) AS emitted_ms, any_value(status) AS status,
         any_value(event_count) AS event_count, any_value(last_event_ms) AS last_event_ms,
         any_value(user_id) AS user_id, any_value(first_event_ms) AS first_event_ms
  FROM snap GROUP BY session_id, value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY status = 'CLOSED' DESC, event_count DESC,
                                                              last_event_ms DESC, emitted_ms ASC) AS rk
  FROM bodies
)"""


def latest_session_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session's most advanced snapshot, copies and stale repeats ignored."""
    return feed.latest_state(snapshots(spark, base_dir)).select(
        "session_id", "user_id", "status", "event_count", "first_event_ms", "last_event_ms", "emitted_ms"
    )


LATEST_SESSION_STATE_SQL = f"""
WITH {duck_feed_cte()}, {_CHOSEN_SQL}
SELECT session_id, user_id, status, event_count, first_event_ms, last_event_ms, emitted_ms FROM ranked WHERE rk = 1
"""


def _closed(snap: DataFrame) -> DataFrame:
    """Per session, its earliest CLOSED message with the body's fields."""
    c = snap.where(F.col("status") == "CLOSED")
    first = F.struct(
        feed.emission_key().alias("at"),
        F.col("user_id"),
        F.col("last_event_ms"),
        F.col("event_count"),
        F.col("click_count"),
        F.col("events"),
    )
    return c.groupBy("session_id").agg(F.min(first).alias("c")).select(
        "session_id",
        F.col("c.at.emitted_ms").alias("closed_ms"),
        F.col("c.user_id").alias("user_id"),
        F.col("c.last_event_ms").alias("last_event_ms"),
        F.col("c.event_count").alias("event_count"),
        F.col("c.click_count").alias("click_count"),
        F.col("c.events").alias("events"),
    )


def session_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary per session that the feed closed."""
    c = _closed(snapshots(spark, base_dir))
    start = F.array_min(F.transform("events", lambda e: e["timestamp"]))
    return c.select(
        "session_id",
        "user_id",
        start.alias("start_ms"),
        "last_event_ms",
        (F.col("last_event_ms") - start).alias("duration_ms"),
        "event_count",
        "click_count",
        "closed_ms",
    )


SESSION_SUMMARIES_SQL = f"""
WITH {duck_feed_cte()},
c AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY emitted_ms, partition, "offset") AS rk
      FROM snap WHERE status = 'CLOSED')
SELECT session_id, user_id, list_min(list_transform(events, lambda e: e.timestamp)) AS start_ms, last_event_ms,
       last_event_ms - list_min(list_transform(events, lambda e: e.timestamp)) AS duration_ms,
       event_count, click_count, emitted_ms AS closed_ms
FROM c WHERE rk = 1
"""


def open_sessions_at_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions the feed never closed, with their latest known state."""
    msgs = messages(spark, base_dir)
    snap = feed.readable_snapshots(msgs)
    end_ms = msgs.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    largest = F.struct(F.col("event_count"), F.col("last_event_ms"), F.col("user_id"))
    g = snap.groupBy("session_id").agg(
        F.count_if(F.col("status") == "CLOSED").alias("closed"),
        F.max(largest).alias("big"),
        F.max("event_count").alias("event_count"),
        F.max("last_event_ms").alias("last_event_ms"),
        F.max("emitted_ms").alias("last_emitted_ms"),
    )
    return g.where(F.col("closed") == 0).select(
        "session_id",
        F.col("big.user_id").alias("user_id"),
        "event_count",
        "last_event_ms",
        "last_emitted_ms",
        (F.lit(end_ms) - F.col("last_event_ms")).alias("idle_ms"),
    )


OPEN_SESSIONS_AT_END_SQL = f"""
WITH {duck_feed_cte()},
g AS (SELECT session_id, count(*) FILTER (WHERE status = 'CLOSED') AS closed, max(event_count) AS event_count,
             max(last_event_ms) AS last_event_ms, max(emitted_ms) AS last_emitted_ms,
             arg_max(user_id, struct_pack(a := event_count, b := last_event_ms, c := user_id)) AS user_id
      FROM snap GROUP BY session_id)
SELECT session_id, user_id, event_count, last_event_ms, last_emitted_ms,
       (SELECT max(emitted_ms) FROM fm) - last_event_ms AS idle_ms
FROM g WHERE closed = 0
"""


def feed_close_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of closing: how long after the last event sessions were closed."""
    c = _closed(snapshots(spark, base_dir)).withColumn("lat", F.col("closed_ms") - F.col("last_event_ms"))
    return c.groupBy(floor_to(F.col("closed_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("lat").alias("min_latency_ms"),
        F.max("lat").alias("max_latency_ms"),
        F.avg("lat").alias("avg_latency_ms"),
        F.count_if(F.col("lat") > LATE_CLOSE_MS).alias("late_closes"),
    )


FEED_CLOSE_LATENCY_SQL = f"""
WITH {duck_feed_cte()},
c AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY emitted_ms, partition, "offset") AS rk
      FROM snap WHERE status = 'CLOSED'),
l AS (SELECT emitted_ms AS closed_ms, emitted_ms - last_event_ms AS lat FROM c WHERE rk = 1)
SELECT closed_ms - closed_ms % 3600000 AS hour_start, count(*) AS sessions, min(lat) AS min_latency_ms,
       max(lat) AS max_latency_ms, avg(lat) AS avg_latency_ms, count(*) FILTER (WHERE lat > 1860000) AS late_closes
FROM l GROUP BY 1
"""


def feed_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, the feed's broken promises and how many bodies break each."""
    return broken_promises(snapshots(spark, base_dir))


def broken_promises(snaps: DataFrame) -> DataFrame:
    """Per session of readable snapshots and problem, how many distinct bodies offend.

    Distinct bodies are taken at their earliest copy and ordered by
    emission. ``not_prefix`` counts bodies whose events are not a prefix of
    every later body's; ``bad_last`` those whose lastEventTimestamp is not their greatest event
    time; ``mixed_visitors`` those holding a visitor other than the session's
    first; ``after_close`` those emitted after the first CLOSED one; ``many_closed``
    the CLOSED ones when there are several. An empty event list is a prefix of any.

    Only a hash of each event is shuffled. A body is a prefix of all later ones
    exactly if every two neighbours from it on share at least its length.
    """
    times = F.transform("events", lambda e: e["timestamp"])
    b = feed.distinct_bodies(
        snaps.withColumns(
            {
                "hashes": F.transform("events", lambda e: F.xxhash64(e["timestamp"], e["userId"], e["eventType"])),
                "bad_last": F.coalesce(F.col("last_event_ms") != F.array_max(times), F.lit(False)),
                "several": F.exists("events", lambda e: ~e["userId"].eqNullSafe(F.col("user_id"))),
            }
        ),
        "status", "user_id", "hashes", "bad_last", "several",
    )
    w = Window.partitionBy("session_id").orderBy("at")
    differs = F.array_position(F.zip_with("hashes", F.lead("hashes").over(w), lambda x, y: ~x.eqNullSafe(y)), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("hashes"))
    size = F.size("hashes")
    first_user = F.first(F.when(size > 0, F.col("user_id")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    closed_at = F.min(F.when(F.col("status") == "CLOSED", F.col("at"))).over(Window.partitionBy("session_id"))
    b = b.withColumn("shared", shared).select(
        "session_id",
        "status",
        (F.min("shared").over(w.rowsBetween(0, Window.unboundedFollowing)) < size).alias("not_prefix"),
        "bad_last",
        ((size > 0) & (F.col("several") | ~F.col("user_id").eqNullSafe(first_user))).alias("mixed_visitors"),
        (closed_at.isNotNull() & (F.col("at") > closed_at)).alias("after_close"),
    )
    g = b.groupBy("session_id").agg(
        F.count_if("not_prefix").alias("not_prefix"),
        F.count_if("bad_last").alias("bad_last"),
        F.count_if("mixed_visitors").alias("mixed_visitors"),
        F.count_if("after_close").alias("after_close"),
        F.count_if(F.col("status") == "CLOSED").alias("closed"),
    )
    problems = F.array(
        *[F.struct(F.lit(p).alias("problem"), F.col(p).alias("detail")) for p in
          ("not_prefix", "bad_last", "mixed_visitors", "after_close")],
        F.struct(F.lit("many_closed").alias("problem"), F.when(F.col("closed") > 1, F.col("closed")).otherwise(0).alias("detail")),
    )
    return (
        g.select("session_id", F.explode(problems).alias("p"))
        .select("session_id", F.col("p.problem").alias("problem"), F.col("p.detail").alias("detail"))
        .where(F.col("detail") > 0)
    )


def feed_snapshot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: messages, copies and event copies (output amplification)."""
    s = snapshots(spark, base_dir)
    return s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "OPEN").alias("open_messages"),
        F.count_if(F.col("status") == "CLOSED").alias("closed_messages"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.max("event_count").alias("max_event_count"),
        F.sum("event_count").alias("total_event_copies"),
    )


FEED_SNAPSHOT_COUNTS_SQL = f"""
WITH {duck_feed_cte()}
SELECT session_id, count(*) AS messages, count(*) FILTER (WHERE status = 'OPEN') AS open_messages,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_messages, count(DISTINCT value) AS distinct_bodies,
       max(event_count) AS max_event_count, CAST(sum(event_count) AS BIGINT) AS total_event_copies
FROM snap GROUP BY session_id
"""


def closed_session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's closed sessions flattened to one row per event."""
    c = _closed(snapshots(spark, base_dir))
    return c.select("session_id", F.posexplode("events").alias("pos", "e")).select(
        "session_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.timestamp").alias("ts_ms"),
        F.col("e.userId").alias("user_id"),
        F.col("e.eventType").alias("event_type"),
    )


CLOSED_SESSION_EVENTS_SQL = f"""
WITH {duck_feed_cte()},
c AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY emitted_ms, partition, "offset") AS rk
      FROM snap WHERE status = 'CLOSED'),
u AS (SELECT session_id, unnest(events) AS e, generate_subscripts(events, 1) AS position FROM c WHERE rk = 1)
SELECT session_id, CAST(position AS INTEGER) AS position, e.timestamp AS ts_ms, e.userId AS user_id,
       e.eventType AS event_type
FROM u
"""


def feed_state_as_of(spark: SparkSession, base_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """What the feed said about every session at ``as_of_ms``.

    The default instant is the exact lower median of all message times.
    """
    msgs = messages(spark, base_dir)
    if as_of_ms is None:
        as_of_ms = lower_median_ms(msgs.select(F.unix_millis("timestamp").alias("t")), "t")
    snap = feed.readable_snapshots(msgs).where(F.col("emitted_ms") <= F.lit(as_of_ms))
    return feed.latest_state(snap).select(
        "session_id",
        "user_id",
        "status",
        "event_count",
        "last_event_ms",
        "emitted_ms",
        (F.lit(as_of_ms) - F.col("last_event_ms")).alias("idle_ms"),
    )


FEED_STATE_AS_OF_SQL = (
    "WITH cutoff AS (SELECT ms AS t FROM (SELECT epoch_us(\"timestamp\") // 1000 AS ms, "
    "row_number() OVER (ORDER BY epoch_us(\"timestamp\")) AS rn, count(*) OVER () AS n FROM session_feed) "
    "WHERE rn = (n - 1) // 2 + 1),"
    + duck_feed_cte(source="(SELECT * FROM session_feed WHERE epoch_us(\"timestamp\") // 1000 <= (SELECT t FROM cutoff))")
    + ", "
    + _CHOSEN_SQL
    + """
SELECT session_id, user_id, status, event_count, last_event_ms, emitted_ms,
       (SELECT t FROM cutoff) - last_event_ms AS idle_ms
FROM ranked WHERE rk = 1
"""
)
