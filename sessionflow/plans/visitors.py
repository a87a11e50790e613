"""Reports over the typed event archive (``visitor_events``).

Every query takes the Spark session and the folder holding the tables.
Missing event times are replaced by arrival times; visitor ids are compared
exactly (case, spaces and Unicode form count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.config import EVENT_TYPES, GAP_MS
from sessionflow.functions.ids import stable_id
from sessionflow.functions.timeunits import HOUR_MS, floor_to, minus, utc_date
from sessionflow.functions.wire import event_json, event_message, ordered_json_array, session_message
from sessionflow.operators import gap
from sessionflow.plans.sqlparts import duck_date, duck_gap_sessions_cte, duck_stable_id
from sessionflow.sources.tables import read_visitor_events

VIEW, CLICK = EVENT_TYPES


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive with missing event times filled from arrival times."""
    return gap.with_event_time(read_visitor_events(spark, base_dir))


def gap_sessions(spark: SparkSession, base_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions that end after ``gap_ms`` of inactivity by event time."""
    return gap.gap_sessions(events(spark, base_dir), gap_ms)


GAP_SESSIONS_SQL = f"""
WITH {duck_gap_sessions_cte()}
SELECT user_id, session_no, start_ms, last_event_ms, event_count, click_count,
       {duck_stable_id("'gap'", "user_id", "first_ev.t", "first_ev.s")} AS session_id
FROM sessions
"""


def default_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp events without an event time with their arrival time."""
    ve = read_visitor_events(spark, base_dir)
    return ve.select(
        "seq",
        "arrival_ms",
        F.coalesce(F.col("ts_ms"), F.col("arrival_ms")).alias("ts_ms"),
        "user_id",
        "event_type",
        F.col("ts_ms").isNull().alias("stamped"),
    )


DEFAULT_TIMESTAMPS_SQL = """
SELECT seq, arrival_ms, coalesce(ts_ms, arrival_ms) AS ts_ms, user_id, event_type, ts_ms IS NULL AS stamped
FROM visitor_events
"""


def sessions_by_key(spark: SparkSession, base_dir: str, key: str = "user_id") -> DataFrame:
    """Per key value: events, first and last arrival, and gap sessions."""
    ev = events(spark, base_dir).where(F.col(key).isNotNull())
    per_key = ev.groupBy(key).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )
    per_session = gap.gap_buckets(ev, key=key).groupBy(key).agg(F.max("session_no").cast("long").alias("sessions"))
    return per_key.join(per_session, key)


SESSIONS_BY_KEY_SQL = f"""
WITH {duck_gap_sessions_cte()}
SELECT user_id, count(*) AS event_count, min(arrival_ms) AS first_arrival_ms,
       max(arrival_ms) AS last_arrival_ms, CAST(max(session_no) AS BIGINT) AS sessions
FROM ev_sess GROUP BY user_id
"""


def session_status(
    spark: SparkSession, base_dir: str, as_of_ms: int | None = None, gap_ms: int = GAP_MS
) -> DataFrame:
    """Which gap sessions were open or closed at ``as_of_ms``.

    Only events that had arrived by then count; the default instant is the
    latest arrival in the table.
    """
    ev = events(spark, base_dir)
    if as_of_ms is None:
        as_of_ms = ev.agg(F.max("arrival_ms")).first()[0]
    arrived = ev.where(F.col("arrival_ms") <= F.lit(as_of_ms))
    s = gap.gap_sessions(arrived, gap_ms)
    return s.select(
        "user_id",
        "session_no",
        "start_ms",
        "last_event_ms",
        "event_count",
        F.when(F.lit(as_of_ms) - F.col("last_event_ms") >= gap_ms, F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias(
            "status"
        ),
    )


SESSION_STATUS_SQL = (
    "WITH cutoff AS (SELECT max(arrival_ms) AS t FROM visitor_events), "
    "arrived AS (SELECT * FROM visitor_events WHERE arrival_ms <= (SELECT t FROM cutoff)),"
    + duck_gap_sessions_cte(source="arrived")
    + """
SELECT user_id, session_no, start_ms, last_event_ms, event_count,
       CASE WHEN (SELECT t FROM cutoff) - last_event_ms >= 1800000 THEN 'CLOSED' ELSE 'OPEN' END AS status
FROM sessions
"""
)


def daily_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC start date: sessions, visitors, events, means and bounces."""
    s = gap_sessions(spark, base_dir)
    return (
        s.groupBy(utc_date(F.col("start_ms")).alias("start_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("visitors"),
            F.sum("event_count").alias("events"),
            F.avg("event_count").alias("avg_events"),
            F.avg(F.col("last_event_ms") - F.col("start_ms")).alias("avg_duration_ms"),
            F.count_if(F.col("event_count") == 1).alias("bounces"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


DAILY_SESSION_STATS_SQL = f"""
WITH {duck_gap_sessions_cte()}
SELECT {duck_date("start_ms")} AS start_date, count(*) AS sessions, count(DISTINCT user_id) AS visitors,
       CAST(sum(event_count) AS BIGINT) AS events, avg(event_count) AS avg_events,
       avg(last_event_ms - start_ms) AS avg_duration_ms,
       count(*) FILTER (WHERE event_count = 1) AS bounces,
       count(*) FILTER (WHERE event_count = 1) / count(*) AS bounce_rate
FROM sessions GROUP BY 1
"""

# Session size buckets, smallest first: (label, least events, most events).
SIZE_BUCKETS = (
    ("1", 1, 1),
    ("2", 2, 2),
    ("3-5", 3, 5),
    ("6-10", 6, 10),
    ("11-100", 11, 100),
    ("101-1000", 101, 1000),
    ("over 1000", 1001, None),
)


def _size_bucket(n):
    expr = None
    for label, lo, hi in SIZE_BUCKETS:
        cond = n >= lo if hi is None else n <= hi
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per size bucket, with events, longest duration and share."""
    s = gap_sessions(spark, base_dir)
    total = Window.partitionBy()
    h = s.groupBy(_size_bucket(F.col("event_count")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").alias("events"),
        F.max(F.col("last_event_ms") - F.col("start_ms")).alias("max_duration_ms"),
    )
    # At most seven rows remain, so the share's global window is trivial.
    return h.withColumn("share", F.col("sessions") / F.sum("sessions").over(total))


SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {duck_gap_sessions_cte()},
b AS (
  SELECT CASE WHEN event_count = 1 THEN '1' WHEN event_count = 2 THEN '2' WHEN event_count <= 5 THEN '3-5'
              WHEN event_count <= 10 THEN '6-10' WHEN event_count <= 100 THEN '11-100'
              WHEN event_count <= 1000 THEN '101-1000' ELSE 'over 1000' END AS bucket, *
  FROM sessions
)
SELECT bucket, count(*) AS sessions, CAST(sum(event_count) AS BIGINT) AS events,
       max(last_event_ms - start_ms) AS max_duration_ms,
       count(*) / (SELECT count(*) FROM sessions) AS share
FROM b GROUP BY bucket
"""


def concurrent_sessions_by_hour(spark: SparkSession, base_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Open sessions and visitors at every UTC hour boundary of the data's span.

    A session is open at instant h when ``start_ms <= h < last_event_ms +
    gap``. Each session expands to the hour boundaries it covers; the full
    hour range comes from ``spark.range`` so hours with none are kept.
    """
    s = gap_sessions(spark, base_dir, gap_ms)
    end = F.col("last_event_ms") + gap_ms
    first_h = floor_to(F.col("start_ms") + (HOUR_MS - 1), HOUR_MS)
    last_h = floor_to(end - 1, HOUR_MS)
    covered = s.where(first_h <= last_h).select(
        "user_id", F.explode(F.sequence(first_h, last_h, F.lit(HOUR_MS))).alias("hour_start")
    )
    counts = covered.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("open_sessions"), F.count_distinct("user_id").alias("open_visitors")
    )
    lo, hi = s.agg(
        F.min(floor_to(F.col("start_ms"), HOUR_MS)), F.max(floor_to(end, HOUR_MS))
    ).first()
    if lo is None:
        return counts.limit(0)
    hours = spark.range(lo, hi + 1, HOUR_MS).withColumnRenamed("id", "hour_start")
    return hours.join(counts, "hour_start", "left").select(
        "hour_start",
        F.coalesce(F.col("open_sessions"), F.lit(0)).alias("open_sessions"),
        F.coalesce(F.col("open_visitors"), F.lit(0)).alias("open_visitors"),
    )


CONCURRENT_SESSIONS_BY_HOUR_SQL = f"""
WITH {duck_gap_sessions_cte()},
span AS (SELECT min(start_ms - ((start_ms % 3600000) + 3600000) % 3600000) AS lo,
                max((last_event_ms + 1800000) - (((last_event_ms + 1800000) % 3600000) + 3600000) % 3600000) AS hi
         FROM sessions),
hours AS (SELECT range AS hour_start FROM span, range(span.lo, span.hi + 1, 3600000))
SELECT h.hour_start, count(s.user_id) AS open_sessions, count(DISTINCT s.user_id) AS open_visitors
FROM hours h LEFT JOIN sessions s ON s.start_ms <= h.hour_start AND h.hour_start < s.last_event_ms + 1800000
GROUP BY h.hour_start
"""


def hourly_active_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of event time: distinct visitors, events and type counts."""
    ev = events(spark, base_dir)
    return ev.groupBy(floor_to(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count_distinct("user_id").alias("visitors"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        F.count_if(F.col("event_type").isNull()).alias("untyped"),
    )


HOURLY_ACTIVE_VISITORS_SQL = """
WITH ev AS (SELECT coalesce(ts_ms, arrival_ms) AS ts_ms, user_id, event_type FROM visitor_events)
SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start, count(DISTINCT user_id) AS visitors,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'PAGE_VIEW') AS views,
       count(*) FILTER (WHERE event_type = 'BUTTON_CLICK') AS clicks,
       count(*) FILTER (WHERE event_type IS NULL) AS untyped
FROM ev GROUP BY 1
"""


def top_visitors_by_events(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` visitors with most events, with their gap-session shape.

    Ranking uses a top-k sort (per-partition heaps, then a merge of ``k``
    rows each), and only the ranked visitors' events are sessionized: the
    ``k`` ids are broadcast, a bound fixed by ``k``.
    """
    ev = events(spark, base_dir)
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = ev.count()
    top = counts.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id"))).cast("int")
    )
    mine = ev.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    shape = gap.gap_sessions(mine).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("event_count").alias("longest_session_events")
    )
    return ranked.join(shape, "user_id").select(
        "rank",
        "user_id",
        "events",
        (F.col("events") / F.lit(total)).alias("share"),
        "sessions",
        "longest_session_events",
    )


TOP_VISITORS_BY_EVENTS_SQL = f"""
WITH {duck_gap_sessions_cte()},
c AS (SELECT user_id, count(*) AS events FROM visitor_events GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank, * FROM c),
sh AS (SELECT user_id, count(*) AS sessions, max(event_count) AS longest_session_events FROM sessions GROUP BY user_id)
SELECT r.rank, r.user_id, r.events, r.events / (SELECT count(*) FROM visitor_events) AS share,
       sh.sessions, sh.longest_session_events
FROM r JOIN sh USING (user_id) WHERE r.rank <= 100
"""


def future_event_report(spark: SparkSession, base_dir: str, ahead_ms: int = 60_000) -> DataFrame:
    """Visitors with events dated more than ``ahead_ms`` after their arrival."""
    ve = read_visitor_events(spark, base_dir)
    ahead = F.col("ts_ms") - F.col("arrival_ms")
    is_future = F.col("ts_ms").isNotNull() & (ahead > ahead_ms)
    return (
        ve.groupBy("user_id")
        .agg(
            F.count_if(is_future).alias("future_events"),
            F.max(F.when(is_future, ahead)).alias("max_ahead_ms"),
            F.min(F.when(is_future, F.col("seq"))).alias("first_seq"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("future_events") > 0)
    )


FUTURE_EVENT_REPORT_SQL = """
SELECT user_id, count(*) FILTER (WHERE ts_ms > arrival_ms + 60000) AS future_events,
       max(ts_ms - arrival_ms) FILTER (WHERE ts_ms > arrival_ms + 60000) AS max_ahead_ms,
       min(seq) FILTER (WHERE ts_ms > arrival_ms + 60000) AS first_seq, count(*) AS events
FROM visitor_events GROUP BY user_id HAVING count(*) FILTER (WHERE ts_ms > arrival_ms + 60000) > 0
"""


def visitor_return_gaps(spark: SparkSession, base_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per visitor with two or more sessions: how long they stayed away."""
    s = gap_sessions(spark, base_dir, gap_ms)
    w = Window.partitionBy("user_id").orderBy("session_no")
    away = s.withColumn("away", F.col("start_ms") - F.lag("last_event_ms").over(w))
    return (
        away.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("away").alias("min_gap_ms"),
            F.max("away").alias("max_gap_ms"),
            F.avg("away").alias("avg_gap_ms"),
            F.count_if(F.col("away") == gap_ms).alias("exact_gap_returns"),
        )
        .where(F.col("sessions") >= 2)
    )


VISITOR_RETURN_GAPS_SQL = f"""
WITH {duck_gap_sessions_cte()},
a AS (SELECT user_id, start_ms - lag(last_event_ms) OVER (PARTITION BY user_id ORDER BY session_no) AS away
      FROM sessions)
SELECT user_id, count(*) AS sessions, min(away) AS min_gap_ms, max(away) AS max_gap_ms, avg(away) AS avg_gap_ms,
       count(*) FILTER (WHERE away = 1800000) AS exact_gap_returns
FROM a GROUP BY user_id HAVING count(*) >= 2
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_visitor_id(uid):
    """Trim surrounding white space and lower-case ASCII letters only."""
    return F.translate(F.regexp_replace(uid, r"^\s+|\s+$", ""), _UPPER, _LOWER)


def visitor_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor ids that differ only by ASCII case or surrounding white space."""
    ve = read_visitor_events(spark, base_dir)
    per_id = ve.groupBy(fold_visitor_id(F.col("user_id")).alias("folded_id"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_id.groupBy("folded_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("events"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("user_id"))).alias("main"),
        )
        .where(F.col("variants") >= 2)
        .select(
            "folded_id",
            "variants",
            "events",
            F.col("main.user_id").alias("main_id"),
            (-F.col("main.neg")).alias("main_events"),
        )
    )


VISITOR_ID_VARIANTS_SQL = """
WITH p AS (
  SELECT translate(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS folded_id, user_id, count(*) AS n
  FROM visitor_events GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY folded_id ORDER BY n DESC, user_id ASC) AS rk FROM p)
SELECT folded_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS events,
       max(user_id) FILTER (WHERE rk = 1) AS main_id, max(n) FILTER (WHERE rk = 1) AS main_events
FROM r GROUP BY folded_id HAVING count(*) >= 2
"""

# Inactivity limits compared by gap_sensitivity, in ms (5 min to 12 h).
SENSITIVITY_GAPS_MS = (300_000, 900_000, 1_800_000, 3_600_000, 43_200_000)


def gap_sensitivity(spark: SparkSession, base_dir: str, gaps_ms=SENSITIVITY_GAPS_MS) -> DataFrame:
    """Session count and shape for each inactivity limit.

    Events closer than the least limit are never parted, so buckets of that width
    serve every limit, and one pass over them numbers the sessions of all.
    """
    buckets = gap.bucket_partials(events(spark, base_dir), min(gaps_ms))
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    away = minus(F.col("min_ts"), F.lag("max_ts").over(by_time))
    running = by_time.rowsBetween(Window.unboundedPreceding, 0)
    numbers = [
        F.struct(F.lit(g).cast("long").alias("gap_ms"), F.count_if(F.col("away") >= g).over(running).alias("session"))
        for g in gaps_ms
    ]
    sessions = (
        buckets.withColumn("away", away)
        .withColumn("limits", F.array(*numbers))
        .select("user_id", "min_ts", "max_ts", "n", F.inline("limits"))
        .groupBy("user_id", "gap_ms", "session")
        .agg(F.sum("n").alias("n"), (F.max("max_ts") - F.min("min_ts")).alias("duration_ms"))
    )
    return sessions.groupBy("gap_ms").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n") == 1).alias("single_event_sessions"),
        F.avg("n").alias("avg_events"),
        F.max("n").alias("max_events"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


GAP_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""(WITH {duck_gap_sessions_cte(g)}
SELECT CAST({g} AS BIGINT) AS gap_ms, count(*) AS sessions, count(*) FILTER (WHERE event_count = 1) AS single_event_sessions,
       avg(event_count) AS avg_events, max(event_count) AS max_events, avg(last_event_ms - start_ms) AS avg_duration_ms
FROM sessions)"""
    for g in SENSITIVITY_GAPS_MS
)


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many came back on each later day.

    A visitor is active on the dates on which their gap sessions start. Sessions
    that start at 0 have lost their event time and are left out.
    """
    s = gap_sessions(spark, base_dir).where(F.col("start_ms") != 0)
    active = s.select("user_id", utc_date(F.col("start_ms")).alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    per_day = (
        active.withColumn("cohort_date", cohort)
        .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_no"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_date"))
    return per_day.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


VISITOR_RETENTION_SQL = f"""
WITH {duck_gap_sessions_cte()},
a AS (SELECT DISTINCT user_id, {duck_date("start_ms")} AS day FROM sessions WHERE start_ms <> 0),
c AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY user_id),
z AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT cohort_date, CAST(date_diff('day', cohort_date, day) AS INTEGER) AS day_no, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN z USING (cohort_date) GROUP BY cohort_date, day, cohort_size
"""


def session_funnel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start date, sessions with a click after their first page view, and the time to it.

    Each session's first view is joined to its clicks, so a session of any length is
    spread over tasks. The median is exact, the lower middle value of an even number.
    """
    at = F.struct("ts_ms", "seq")
    ev = gap.assign_gap_sessions(events(spark, base_dir))
    session = ["user_id", "session_no"]
    per = ev.groupBy(*session).agg(
        F.min("ts_ms").alias("start_ms"), F.min(F.when(F.col("event_type") == EVENT_TYPES[0], at)).alias("view")
    )
    clicks = ev.where(F.col("event_type") == EVENT_TYPES[1]).select(*session, at.alias("at"))
    first = (
        clicks.join(per.select(*session, "view"), session)
        .where(F.col("at") > F.col("view"))
        .groupBy(*session)
        .agg((F.min("at.ts_ms") - F.min("view.ts_ms")).alias("to_click"))
    )
    return (
        per.join(first, session, "left")
        .groupBy(utc_date(F.col("start_ms")).alias("start_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("view").alias("viewed"),
            F.count("to_click").alias("clicked"),
            F.try_divide(F.count("to_click"), F.count("view")).alias("click_rate"),
            F.avg("to_click").alias("avg_to_click_ms"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY to_click)").cast("long").alias("median_to_click_ms"),
        )
    )


SESSION_FUNNEL_BY_DAY_SQL = f"""
WITH {duck_gap_sessions_cte()},
v AS (SELECT *, row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts_ms, seq) AS i FROM ev_sess),
f AS (SELECT user_id, session_no, min(ts_ms) AS start_ms, min(i) FILTER (WHERE event_type = 'PAGE_VIEW') AS vi,
             min(ts_ms) FILTER (WHERE event_type = 'PAGE_VIEW') AS vt FROM v GROUP BY 1, 2),
c AS (SELECT f.user_id, f.session_no, min(v.ts_ms) - min(f.vt) AS d FROM f JOIN v USING (user_id, session_no)
      WHERE v.event_type = 'BUTTON_CLICK' AND v.i > f.vi GROUP BY 1, 2)
SELECT {duck_date("start_ms")} AS start_date, count(*) AS sessions, count(vi) AS viewed, count(d) AS clicked,
       CASE WHEN count(vi) > 0 THEN count(d) / count(vi) END AS click_rate, avg(d) AS avg_to_click_ms,
       quantile_disc(d, 0.5) AS median_to_click_ms
FROM f LEFT JOIN c USING (user_id, session_no) GROUP BY 1
"""


def approx_hourly_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per hour with HyperLogLog++ sketches."""
    ev = events(spark, base_dir)
    return ev.groupBy(floor_to(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_session_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of gap-session duration per start date.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most 1/accuracy.
    """
    s = gap_sessions(spark, base_dir)
    q = F.percentile_approx(F.col("last_event_ms") - F.col("start_ms"), [0.5, 0.9, 0.99], accuracy)
    return (
        s.groupBy(utc_date(F.col("start_ms")).alias("start_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "start_date",
            "sessions",
            F.col("q")[0].cast("long").alias("p50_ms"),
            F.col("q")[1].cast("long").alias("p90_ms"),
            F.col("q")[2].cast("long").alias("p99_ms"),
        )
    )


def encode_sessions(spark: SparkSession, base_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Gap sessions as JSON feed messages, events in arrival order.

    The status is taken at the table's latest arrival. Each message carries
    the whole event list, so a session's list is built once, in one task;
    that is the size of the message itself.
    """
    ev = events(spark, base_dir)
    as_of = ev.agg(F.max("arrival_ms")).first()[0]
    assigned = gap.assign_gap_sessions(ev, gap_ms)
    item = F.struct(
        F.col("arrival_ms"), F.col("seq"), event_json(F.col("ts_ms"), F.col("user_id"), F.col("event_type")).alias("json")
    )
    first = F.struct(F.col("ts_ms").alias("ts"), F.col("seq"))
    s = assigned.groupBy("user_id", "session_no").agg(
        F.collect_list(item).alias("items"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("last_event_ms"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.min(first).alias("first"),
    )
    sid = stable_id(F.lit("gap"), F.col("user_id"), F.col("first.ts"), F.col("first.seq"))
    status = F.when(F.lit(as_of) - F.col("last_event_ms") < gap_ms, F.lit("OPEN")).otherwise(F.lit("CLOSED"))
    s = s.withColumn("session_id", sid).withColumn("status", status)
    return s.select(
        "session_id",
        "user_id",
        "start_ms",
        "status",
        "event_count",
        session_message(ordered_json_array(F.col("items")), F.col("last_event_ms"), F.col("status"), F.col("session_id")).alias(
            "value"
        ),
    )


def publish_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event archive rows as keyed raw-topic messages (key: seq as text)."""
    ve = read_visitor_events(spark, base_dir)
    return ve.select(
        F.col("seq").cast("string").alias("key"),
        event_message(F.col("ts_ms"), F.col("user_id"), F.col("event_type")).alias("value"),
    )
