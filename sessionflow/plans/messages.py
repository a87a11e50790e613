"""Reports and jobs over the raw input topic (``raw_events``).

The topic capture has the message source's fixed schema; ``arrival_ms`` is
the message timestamp in whole milliseconds. Decoding and validation follow
``operators.decode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.config import EVENT_TYPES, RAW_TOPIC, FEED_TOPIC, run_dir
from sessionflow.functions.sizing import broadcast_if_small
from sessionflow.functions.timeunits import MINUTE_MS, floor_to, minus, utc_date
from sessionflow.operators import decode, gap
from sessionflow.plans.sqlparts import duck_classify_cte, duck_date, duck_ms
from sessionflow.sources import store
from sessionflow.sources.tables import read_group_offsets, read_messages

RAW_ORDER = ("partition", "offset")


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.decode_events(read_messages(spark, base_dir))


def decoded_once(spark: SparkSession, base_dir: str, out_dir: str, topic: str = "raw_events") -> DataFrame:
    """All messages of a raw topic classified and stored below ``out_dir``, for jobs that read them several times."""
    rows = decode.storable(decode.classify_messages(read_messages(spark, base_dir, topic)))
    return store.written(rows, f"{out_dir}/classified")


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted raw messages as typed events, one row per message."""
    return decoded(spark, base_dir)


DECODE_EVENTS_SQL = f"""
WITH {duck_classify_cte()}
SELECT partition, "offset", arrival_ms, ts_ms, user_id, event_type FROM dec
"""


def validate_events(
    spark: SparkSession, base_dir: str, on_error: str = "quarantine", quarantine_dir: str | None = None
) -> DataFrame:
    """Outcome and reason of every raw message.

    With ``on_error="quarantine"`` rejected messages are also written, with
    their bytes and reason, to a Parquet quarantine table at
    ``quarantine_dir`` (a fresh folder under the shared folder by default).
    With ``on_error="fail"`` evaluation stops at the first rejected message.
    """
    if on_error != "quarantine":
        return decode.validate_events(read_messages(spark, base_dir), on_error)
    rows = decoded_once(spark, base_dir, run_dir(spark, "validate_events"))
    decode.quarantine_rows(rows).write.mode("append").parquet(quarantine_dir or run_dir(spark, "quarantine"))
    return rows.select("partition", "offset", "outcome", "reason")


VALIDATE_EVENTS_SQL = f"""
WITH {duck_classify_cte()}
SELECT partition, "offset", outcome, reason FROM cls
"""


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily message counts by outcome and reason, with each pair's share."""
    c = decode.classify_messages(read_messages(spark, base_dir))
    per = c.groupBy(utc_date(F.col("arrival_ms")).alias("arrival_date"), "outcome", "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
    day = Window.partitionBy("arrival_date")
    return per.withColumn("share", F.col("messages") / F.sum("messages").over(day))


QUARANTINE_REPORT_SQL = f"""
WITH {duck_classify_cte()},
g AS (SELECT {duck_date("arrival_ms")} AS arrival_date, outcome, reason, count(*) AS messages FROM cls GROUP BY 1, 2, 3)
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_date) AS share FROM g
"""


def event_type_mix_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival date and event type: events, visitors and share of the day."""
    d = decoded(spark, base_dir)
    per = d.groupBy(utc_date(F.col("arrival_ms")).alias("arrival_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("visitors")
    )
    return per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("arrival_date")))


EVENT_TYPE_MIX_BY_DAY_SQL = f"""
WITH {duck_classify_cte()},
g AS (SELECT {duck_date("arrival_ms")} AS arrival_date, event_type, count(*) AS events,
             count(DISTINCT user_id) AS visitors FROM dec GROUP BY 1, 2)
SELECT *, events / sum(events) OVER (PARTITION BY arrival_date) AS share FROM g
"""

# Delivery-delay buckets: (label, upper bound in ms, exclusive); first is d < 0.
LATENESS_BUCKETS = (
    ("under_1s", 1_000),
    ("under_1m", 60_000),
    ("under_1h", 3_600_000),
    ("under_1d", 86_400_000),
)


def _lateness_bucket(d):
    expr = F.when(d < 0, F.lit("future"))
    for label, bound in LATENESS_BUCKETS:
        expr = expr.when(d < bound, F.lit(label))
    return expr.otherwise(F.lit("days"))


def event_lateness_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events reach the topic, bucketed by arrival minus event time."""
    c = decode.classify_messages(read_messages(spark, base_dir)).where(F.col("ts_numeric"))
    d = minus(F.col("arrival_ms"), F.col("ts_ms"))
    return c.groupBy(_lateness_bucket(d).alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("visitors"),
        F.max(F.abs(d)).alias("max_abs_ms"),
    )


EVENT_LATENESS_HISTOGRAM_SQL = f"""
WITH {duck_classify_cte()},
b AS (SELECT *, arrival_ms - ts_ms AS d FROM dec WHERE ts_numeric)
SELECT CASE WHEN d < 0 THEN 'future' WHEN d < 1000 THEN 'under_1s' WHEN d < 60000 THEN 'under_1m'
            WHEN d < 3600000 THEN 'under_1h' WHEN d < 86400000 THEN 'under_1d' ELSE 'days' END AS bucket,
       count(*) AS events, count(DISTINCT user_id) AS visitors, max(abs(d)) AS max_abs_ms
FROM b GROUP BY 1
"""


def late_event_rate_by_partition(spark: SparkSession, base_dir: str, late_ms: int = 60_000) -> DataFrame:
    """Per topic partition: messages, accepted, late, future, span and gaps."""
    c = decode.classify_messages(read_messages(spark, base_dir))
    ok = F.col("outcome") == decode.ACCEPTED
    d = minus(F.col("arrival_ms"), F.col("ts_ms"))
    return c.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("accepted"),
        F.count_if(ok & (d > late_ms)).alias("late"),
        F.count_if(ok & (d < 0)).alias("future"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("offsets_missing"),
    )


LATE_EVENT_RATE_BY_PARTITION_SQL = f"""
WITH {duck_classify_cte()}
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome = 'accepted' AND arrival_ms - ts_v > 60000) AS late,
       count(*) FILTER (WHERE outcome = 'accepted' AND ts_v > arrival_ms) AS future,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       max("offset") - min("offset") + 1 - count(*) AS offsets_missing
FROM cls GROUP BY partition
"""


def duplicate_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries: groups of messages with equal key and body bytes.

    Bodies are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of bodies of several KB.
    """
    m = read_messages(spark, base_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    first = F.struct(F.col("arrival_ms"), F.col("partition"), F.col("offset"))
    g = m.groupBy("key", F.sha2(F.col("value"), 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(first).alias("first"),
        F.max("arrival_ms").alias("last_ms"),
        F.min("partition").alias("pmin"),
        F.max("partition").alias("pmax"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("key").cast("string").alias("key"),
        "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        (F.col("last_ms") - F.col("first.arrival_ms")).alias("spread_ms"),
        (F.col("pmin") == F.col("pmax")).alias("same_partition"),
    )


DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT key, value, partition, "offset", {duck_ms('"timestamp"')} AS ms FROM raw_events
           WHERE key IS NOT NULL AND value IS NOT NULL),
g AS (SELECT key, value, count(*) AS copies, min(struct_pack(a := ms, p := partition, o := "offset")) AS f,
             max(ms) - min(ms) AS spread_ms, min(partition) = max(partition) AS same_partition
      FROM m GROUP BY key, value HAVING count(*) >= 2)
SELECT decode(key) AS key, copies, f.p AS first_partition, f.o AS first_offset, spread_ms, same_partition FROM g
"""


def _log_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = [
        read_messages(spark, base_dir, "raw_events").select("topic", "partition", "offset", "arrival_ms"),
        read_messages(spark, base_dir, "session_feed").select("topic", "partition", "offset", "arrival_ms"),
    ]
    return logs[0].unionByName(logs[1])


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each consumer group is behind on each committed partition.

    The committed-offset table is bounded by groups times partitions; it is
    broadcast after a size check to pick the unread message of each row out
    of the logs without shuffling them.
    """
    offsets = read_group_offsets(spark, base_dir)
    logs = _log_ends(spark, base_dir)
    ends = logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    wanted = broadcast_if_small(offsets.select("topic", "partition", F.col("committed_offset").alias("offset")).distinct())
    at_commit = logs.join(wanted, ["topic", "partition", "offset"], "left_semi").groupBy("topic", "partition", "offset").agg(
        F.min("arrival_ms").alias("unread_ms")
    )
    out = (
        offsets.join(ends, ["topic", "partition"], "left")
        .join(
            at_commit.withColumnRenamed("offset", "committed_offset"),
            ["topic", "partition", "committed_offset"],
            "left",
        )
        .withColumn("log_end", F.coalesce(F.col("log_end"), F.lit(0).cast("long")))
        .withColumn("lag_messages", F.col("log_end") - F.col("committed_offset"))
    )
    return out.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "log_end",
        "lag_messages",
        F.when(F.col("lag_messages") != 0, F.col("unread_ms")).alias("oldest_unread_ms"),
    )


CONSUMER_LAG_SQL = f"""
WITH logs AS (SELECT topic, partition, "offset", {duck_ms('"timestamp"')} AS ms FROM raw_events
              UNION ALL SELECT topic, partition, "offset", {duck_ms('"timestamp"')} FROM session_feed),
ends AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM logs GROUP BY 1, 2),
g AS (SELECT o.group_id, o.topic, o.partition, o.committed_offset, coalesce(e.log_end, 0) AS log_end
      FROM group_offsets o LEFT JOIN ends e USING (topic, partition))
SELECT g.*, log_end - committed_offset AS lag_messages,
       CASE WHEN log_end - committed_offset <> 0 THEN
         (SELECT min(l.ms) FROM logs l WHERE l.topic = g.topic AND l.partition = g.partition
                                          AND l."offset" = g.committed_offset) END AS oldest_unread_ms
FROM g
"""


def committed_start(spark: SparkSession, base_dir: str, group: str = "sessionizer", topic: str = RAW_TOPIC) -> DataFrame:
    """Per partition, the offset the group resumes from (its committed offset)."""
    return (
        read_group_offsets(spark, base_dir)
        .where((F.col("group_id") == group) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("committed_offset").alias("start_offset"))
    )


def from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after the start offset of their partition; a partition without one yields nothing.

    ``messages`` may be a stream. ``starts`` has a row a partition, and is broadcast after a size check.
    """
    late = messages.join(broadcast_if_small(starts), "partition").where(F.col("offset") >= F.col("start_offset"))
    return late.select(*messages.columns)


def resume_from_committed(
    spark: SparkSession, base_dir: str, group: str = "sessionizer", commit_dir: str | None = None
) -> DataFrame:
    """Messages a consumer group reads on start: from its committed offsets.

    Partitions the group never committed start at the log end and yield
    nothing. The messages are stored first; only then is the group's progress
    committed, as new rows of the table at ``commit_dir``, from which the
    next start with that folder goes on. A failed read commits nothing.
    """
    commits = commit_dir or run_dir(spark, "group_offsets")
    starts = committed_start(spark, base_dir, group)
    if store.exists(spark, commits):
        own = spark.read.parquet(commits).where((F.col("group_id") == group) & (F.col("topic") == RAW_TOPIC))
        starts = starts.unionByName(own.select("partition", F.col("committed_offset").alias("start_offset")))
        starts = starts.groupBy("partition").agg(F.max("start_offset").alias("start_offset"))
    read = from_offsets(read_messages(spark, base_dir), starts).select("partition", "offset", "arrival_ms", "value")
    out = store.written(read, run_dir(spark, "resume_from_committed"))
    out.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        F.lit(RAW_TOPIC).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("commit_ts"),
    ).write.mode("append").parquet(commits)
    return out


RESUME_FROM_COMMITTED_SQL = f"""
WITH s AS (SELECT partition, max(committed_offset) AS start_offset FROM group_offsets
           WHERE group_id = 'sessionizer' AND topic = 'clickstream-raw' GROUP BY partition)
SELECT r.partition, r."offset", {duck_ms('r."timestamp"')} AS arrival_ms, r.value
FROM raw_events r JOIN s USING (partition) WHERE r."offset" >= s.start_offset
"""


def approx_daily_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per arrival date among decoded messages."""
    d = decoded(spark, base_dir)
    return d.groupBy(utc_date(F.col("arrival_ms")).alias("arrival_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_lateness_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delivery delay per partition."""
    c = decode.classify_messages(read_messages(spark, base_dir)).where(F.col("ts_numeric"))
    q = F.percentile_approx(minus(F.col("arrival_ms"), F.col("ts_ms")), [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("partition").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "partition",
        "events",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )


def approx_heavy_visitors(spark: SparkSession, base_dir: str, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Heavy-hitter visitors in one pass, from a sketch of the most frequent ids.

    The sketch keeps at most ``counters`` ids, whatever the number of visitors; it is
    merged over tasks in the same aggregation that counts all events. Its error
    is at most 3.5 / ``counters`` of all events, so visitors that hold ``share`` of them are
    reported, and none that fall short of it by more than twice the error.
    """
    reported = int(2 / share)
    totals = decoded(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(user_id, {reported}, {counters})").alias("top")
    )
    floor = F.lit(share - 3.5 / counters) * F.col("n")
    return (
        totals.select("n", F.inline("top").alias("user_id", "events"))
        .where(F.col("events") >= floor)
        .select(
            "user_id",
            F.col("events").cast("double").alias("events_est"),
            (F.col("events") / F.col("n")).alias("share_est"),
        )
    )


def hot_visitor_report(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Visitors holding at least ``share`` of decoded events, with their shape.

    At most ``1/share`` visitors qualify, so the hot set is broadcast and only
    their events are sessionized. The decoded events are stored first, as they are read several times.
    """
    d = store.written(decoded(spark, base_dir), run_dir(spark, "hot_visitor_report"))
    n = d.count()
    counts = d.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    hot = counts.where(F.col("events") >= F.lit(share * n))
    hot_ids = F.broadcast(hot.select("user_id"))
    mine = d.join(hot_ids, "user_id", "left_semi")
    parts = mine.groupBy("user_id").agg(F.count_distinct("partition").alias("partitions"))
    minute = (
        mine.groupBy("user_id", floor_to(F.col("arrival_ms"), MINUTE_MS).alias("m"))
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("busiest_minute_events"))
    )
    shape = gap.gap_sessions(mine, order=RAW_ORDER).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gap_sessions"), F.max("event_count").alias("longest_session_events")
    )
    return (
        hot.join(parts, "user_id")
        .join(minute, "user_id")
        .join(shape, "user_id")
        .select(
            "user_id",
            "events",
            (F.col("events") / F.lit(n)).alias("share"),
            "partitions",
            "busiest_minute_events",
            "gap_sessions",
            "longest_session_events",
        )
    )


HOT_VISITOR_REPORT_SQL = f"""
WITH {duck_classify_cte()},
n AS (SELECT count(*) AS n FROM dec),
c AS (SELECT user_id, count(*) AS events, count(DISTINCT partition) AS partitions FROM dec GROUP BY user_id),
h AS (SELECT * FROM c WHERE events >= 0.01 * (SELECT n FROM n)),
mm AS (SELECT user_id, max(k) AS busiest_minute_events FROM
        (SELECT user_id, arrival_ms // 60000, count(*) AS k FROM dec GROUP BY 1, 2) GROUP BY user_id),
e AS (SELECT * FROM dec WHERE user_id IN (SELECT user_id FROM h)),
en AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w >= 1800000 THEN 1 ELSE 0 END AS nw
       FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, partition, "offset")),
es AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY ts_ms, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM en),
ss AS (SELECT user_id, sn, count(*) AS k FROM es GROUP BY 1, 2),
sh AS (SELECT user_id, count(*) AS gap_sessions, max(k) AS longest_session_events FROM ss GROUP BY 1)
SELECT h.user_id, h.events, h.events / (SELECT n FROM n) AS share, h.partitions, mm.busiest_minute_events,
       sh.gap_sessions, sh.longest_session_events
FROM h JOIN mm USING (user_id) JOIN sh USING (user_id)
"""
