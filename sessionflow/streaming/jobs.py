"""Structured Streaming jobs of the sessionizer and the feed's consumers.

Every job reads a stream with a declared schema, checkpoints its source
offsets and state under a folder in the shared folder, and writes to an
exactly-once file sink (or merges per micro-batch, idempotently). The
functions taking ``(spark, base_dir)`` replay a captured table through the
job: the table is released in ranges of arrival time (``sources.replay``), and
the query is restarted from its checkpoint for every range, as after a stop. They return the sink's content read back.

Spark's RocksDB state store provider is selected for stateful queries
unless the session already chose one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sessionflow.config import FLUSH_MS, GAP_MS, run_dir
from sessionflow.functions.ids import stable_id
from sessionflow.functions.timeunits import DAY_MS, MINUTE_MS, floor_to, message_ms, utc_date
from sessionflow.functions.wire import event_json, session_fields, session_message
from sessionflow.operators import decode, feed, gap, tick
from sessionflow.plans.gap_table import ARCHIVE_ORDER, GapSessionTable
from sessionflow.plans.jobs import RAW_ORDER
from sessionflow.plans.messages import committed_start, from_offsets
from sessionflow.sources import replay, store
from sessionflow.sources.tables import MESSAGE_SCHEMA, VISITOR_EVENT_SCHEMA, read_messages, read_table, read_visitor_events
from sessionflow.streaming.processor import EMISSION, TickSessionizer
from sessionflow.streaming.spread import SpreadSessionizer, closed_rows, snapshot_rows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait until the queries have processed everything available."""
    for q in queries:
        q.awaitTermination()


def wait_for_batch(query: StreamingQuery, done: Callable[[StreamingQueryProgress], bool]) -> None:
    """Wait until the query's latest finished batch satisfies ``done``; raise if the query fails.

    Jobs on the wall clock start batches without new input too, so waiting for all batches would never end.
    """
    while not (query.lastProgress and done(query.lastProgress)):
        if query.awaitTermination(0.2):
            raise RuntimeError("the query was stopped")


def stop_when_published(query: StreamingQuery, quiet_ms: int) -> None:
    """Stop a job on the wall clock once its input is read and ``quiet_ms`` have passed after that."""
    clock = "RateStream"
    wait_for_batch(query, lambda p: all(s.startOffset == s.endOffset for s in p.sources if not s.description.startswith(clock)))
    end = datetime.now(UTC) + timedelta(milliseconds=quiet_ms)
    wait_for_batch(query, lambda p: datetime.fromisoformat(p.timestamp) > end)
    query.stop()


def replay_legs(
    spark: SparkSession,
    table: DataFrame,
    root: str,
    schema: str,
    key: str,
    arrival: str,
    start: Callable[[str], Sequence[StreamingQuery]],
    legs: int = 1,
    end_marker: bool = True,
) -> None:
    """Feed ``table`` in arrival order to the queries ``start`` builds, over ``legs`` runs.

    Each leg writes the next range of arrival times to the input folder,
    (re)starts the queries from their checkpoints with an available-now
    trigger, and waits for them; the last leg also releases the
    end-of-input marker when ``end_marker`` is set.
    """
    src = f"{root}/input"
    ranges = replay.arrival_ranges(table, legs)
    for i, own in enumerate(ranges):
        table.where(own).write.mode("append").parquet(src)
        if end_marker and i == len(ranges) - 1:
            replay.release_end_marker(spark, src, schema, key, arrival)
        run_available(start(src))


def _stream(spark: SparkSession, src: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(src)


def _table_stream(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    """A captured table as a stream. The pattern lets it be one file as well as a folder of files."""
    return _stream(spark, f"{base_dir.rstrip('/')}/{name}.parquet*", schema)


def _file_sink(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (), every: str | None = None
) -> StreamingQuery:
    """Write a stream to ``root/name``: what is available now, or a batch ``every`` interval until stopped."""
    return (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start(f"{root}/{name}")
    )


# The sessionizer over the event archive -------------------------------------------


def _sessionize(
    events: DataFrame,
    order: Sequence[str],
    emit: str,
    with_events: bool,
    live: bool = False,
    gap_ms: int = GAP_MS,
    flush_ms: int = FLUSH_MS,
    state: DataFrame | None = None,
) -> DataFrame:
    return events.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=TickSessionizer(tuple(order), gap_ms, flush_ms, emit, with_events, live),
        outputStructType=EMISSION,
        outputMode="Append",
        timeMode="ProcessingTime" if live else "EventTime",
        initialState=None if state is None else state.groupBy("user_id"),
    )


def _each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], root: str, every: str | None = None) -> StreamingQuery:
    """Pass what is available now to ``handle``, or a batch ``every`` interval until stopped."""
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoints/feed")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def _archive_replay(spark: SparkSession, base_dir: str, job: str, publish: Callable[[DataFrame, int, int], DataFrame], legs: int) -> DataFrame:
    """What the sessionizer publishes of the event archive. A visitor's tick phase, session count and open session are kept between batches."""
    root = run_dir(spark, job)

    def start(src: str):
        sessionizer = SpreadSessionizer(root, order=("seq",), publish=publish)
        return [_each_batch(_stream(spark, src, VISITOR_EVENT_SCHEMA), sessionizer.take_events, root)]

    replay_legs(
        spark, read_visitor_events(spark, base_dir), root, VISITOR_EVENT_SCHEMA,
        "user_id", "arrival_ms", start, legs=legs,
    )
    return spark.read.parquet(f"{root}/feed")


def stream_snapshots(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """The minute feed from a streaming query with per-visitor state and tick phases."""
    return _archive_replay(spark, base_dir, "stream_snapshots", snapshot_rows, legs).select(
        "user_id", "tick_ms", "session_no", "status", "event_count", "last_event_ms"
    )


def stream_closed_sessions(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Each session once, when it closes, with its whole event list."""
    return _archive_replay(spark, base_dir, "stream_closed_sessions", closed_rows, legs).select(
        "user_id", "session_no", "close_ms", "first_arrival_ms", "event_count", "last_event_ms", "events"
    )


# The sessionizer over the raw topic ---------------------------------------------------


def _raw_stream(spark: SparkSession, src: str) -> DataFrame:
    return _stream(spark, src, MESSAGE_SCHEMA).withColumn("arrival_ms", message_ms(F.col("timestamp")))


def _decoded_for_sessions(classified: DataFrame) -> DataFrame:
    """Accepted events ready for the sessionizer; the end marker passes with a null key."""
    marker = replay.is_end_marker(classified, "user_id")
    keep = classified.where((F.col("outcome") == decode.ACCEPTED) | marker)
    return keep.select(
        F.when(~marker, F.col("user_id")).alias("user_id"),
        "partition",
        "offset",
        "arrival_ms",
        "ts_ms",
        event_json(F.col("ts_ms"), F.col("user_id"), F.col("event_type")).alias("event_json"),
        stable_id(F.lit("tick"), F.col("user_id"), F.col("arrival_ms"), F.col("partition"), F.col("offset")).alias(
            "candidate_id"
        ),
        F.timestamp_millis(F.col("arrival_ms")).alias("arrival_ts"),
    ).withWatermark("arrival_ts", "1 millisecond").drop("arrival_ts")


def _quarantine_stream(classified: DataFrame) -> DataFrame:
    marker = replay.is_end_marker(classified, "user_id")
    return decode.quarantine_rows(classified.where(~marker))


def _feed_messages(emissions: DataFrame) -> DataFrame:
    """Emissions as unkeyed messages. An unchanged session repeats its value, so the tick tells them apart."""
    value = session_message(F.col("events"), F.col("last_event_ms"), F.col("status"), F.col("session_id"))
    return emissions.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), "tick_ms")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The messages published below ``root``, decoded. Both sinks replace what a repeated batch wrote before, so there are no copies."""
    sent = spark.read.schema("key BINARY, value STRING, tick_ms BIGINT").parquet(f"{root}/feed")
    return sent.withColumns(session_fields(F.col("value")))


def sessionizer_queries(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    emit: str = "all",
    live: bool = False,
    every: str | None = None,
    gap_ms: int = GAP_MS,
    flush_ms: int = FLUSH_MS,
    state: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the sessionizer on a stream of raw messages, as the message queue's source returns them.

    Two queries share the source: one quarantines rejected messages, one
    decodes, keeps per-visitor session state and the tick phase, and publishes
    every emission as a message to the feed folder. Both checkpoint
    their source offsets (and the state) under ``root``.

    With ``live`` an event arrives when the job reads it and ticks follow the
    wall clock, also without new input; else arrival is the message time, for
    replays. ``every`` (such as ``"1 second"``) runs batches until the queries
    are stopped; without it they end once they have read what is available.

    ``state`` holds open sessions and tick phases to begin with, as ``history_state`` stores
    them. It counts at the first start only, but is passed at every start.
    """
    use_rocksdb(spark)
    classified = decode.classify_messages(messages.withColumn("arrival_ms", message_ms(F.col("timestamp"))))
    quarantine = _file_sink(_quarantine_stream(classified), root, "quarantine", every=every)
    events = _decoded_for_sessions(classified)
    emissions = _sessionize(events, RAW_ORDER, emit, True, live, gap_ms, flush_ms, state)
    return [quarantine, _file_sink(_feed_messages(emissions), root, "feed", every=every)]


def spread_sessionizer_query(
    messages: DataFrame, root: str, gap_ms: int = GAP_MS, flush_ms: int = FLUSH_MS
) -> StreamingQuery:
    """The sessionizer for replays and backfills, whose batches are large; arrival is the message time.

    Publishes and quarantines below ``root`` as ``sessionizer_queries`` does, but spreads each visitor over many tasks.
    """
    messages = messages.withColumn("arrival_ms", message_ms(F.col("timestamp")))
    return _each_batch(messages, SpreadSessionizer(root, gap_ms, flush_ms).take, root)


def spread_live_query(rows: DataFrame, root: str, sessionizer: SpreadSessionizer, every: str = "1 second") -> StreamingQuery:
    """The sessionizer on the wall clock for busy topics: each batch's rows arrive when it starts, and ticks due by then are played.

    A stream that counts seconds runs beside ``rows``, so that ticks come without new input too.
    """
    clock = rows.sparkSession.readStream.format("rate").load().select(F.lit(True).alias("is_clock"))
    both = rows.withColumn("is_clock", F.lit(False)).unionByName(clock, allowMissingColumns=True)
    return _each_batch(both.withColumn("now", F.unix_millis(F.current_timestamp())), sessionizer.take_live, root, every)


def _raw_replay(spark: SparkSession, base_dir: str, job: str, legs: int) -> DataFrame:
    root = run_dir(spark, job)
    replay_legs(
        spark, read_messages(spark, base_dir), root, MESSAGE_SCHEMA, "user_id", "timestamp",
        lambda src: [spread_sessionizer_query(_stream(spark, src, MESSAGE_SCHEMA), root)], legs=legs,
    )
    return read_published(spark, root)


FEED_COLUMNS = ["user_id", "tick_ms", "status", "event_count", "last_event_ms", "value"]


def sessionize_stream(spark: SparkSession, base_dir: str, legs: int = 1) -> DataFrame:
    """The project's job: raw topic in, minute snapshots and CLOSED rows out."""
    return _raw_replay(spark, base_dir, "sessionize_stream", legs).select("session_id", *FEED_COLUMNS)


def sessionize_restart(spark: SparkSession, base_dir: str, legs: int = 4) -> DataFrame:
    """The sessionizer stopped after several batches and resumed from its checkpoint."""
    return _raw_replay(spark, base_dir, "sessionize_restart", legs).select("session_id", *FEED_COLUMNS)


def history_state(
    messages: DataFrame, cutover_ms: int, root: str, gap_ms: int = GAP_MS, flush_ms: int = FLUSH_MS
) -> DataFrame:
    """The job's state at ``cutover_ms``, built from all ``messages`` that arrived before and stored below ``root``.

    Rejected messages go to ``root/history_quarantine``.
    """
    rows = store.written(decode.storable(decode.classify_messages(messages)), f"{root}/history")
    decode.quarantine_rows(rows).write.mode("overwrite").parquet(f"{root}/history_quarantine")
    event = event_json(F.col("ts_ms"), F.col("user_id"), F.col("event_type"))
    known = rows.where(F.col("outcome") == decode.ACCEPTED)
    return store.written(tick.state_at(known, cutover_ms, RAW_ORDER, event, gap_ms, flush_ms), f"{root}/state")


def bootstrap_live_state(
    spark: SparkSession, base_dir: str, cutover_ms: int | None = None, legs: int = 2
) -> DataFrame:
    """Cut over from history to the live job: sessions open at ``cutover_ms`` go on with all their events.

    Messages that arrived before the cutover are read as a table, the others as a stream. Without a given instant,
    the last day of the topic is streamed.
    """
    root = run_dir(spark, "bootstrap_live_state")
    topic = read_messages(spark, base_dir)
    if cutover_ms is None:
        cutover_ms = (topic.agg(F.max("arrival_ms")).first()[0] or 0) // DAY_MS * DAY_MS
    # Whole milliseconds, so the conditions reach the scan as bounds of the message time.
    before = F.col("timestamp") < F.timestamp_millis(F.lit(cutover_ms))
    SpreadSessionizer(root).begin(topic.where(before), cutover_ms)
    replay_legs(
        spark, topic.where(~before), root, MESSAGE_SCHEMA, "user_id", "timestamp",
        lambda src: [spread_sessionizer_query(_stream(spark, src, MESSAGE_SCHEMA), root)], legs=legs,
    )
    return read_published(spark, root).select("session_id", *FEED_COLUMNS)


def stream_publish(spark: SparkSession, base_dir: str, legs: int = 2) -> DataFrame:
    """Publish the sessionizer's emissions as unkeyed JSON messages, and decode what was published."""
    return _raw_replay(spark, base_dir, "stream_publish", legs).select(*FEED_COLUMNS)


def live_visitor_totals(
    spark: SparkSession, base_dir: str, group: str | None = None, gap_ms: int = GAP_MS, flush_ms: int = FLUSH_MS
) -> DataFrame:
    """Run the job on the wall clock over the raw topic, and count what it published per visitor.

    Starts from the earliest message, or from the committed offsets of ``group``. The
    job itself has no end; here it is stopped one flush after all input is read, when
    every event has been published. Counts come from the last snapshot of each session.
    """
    root = run_dir(spark, "live_visitor_totals")
    topic = _table_stream(spark, base_dir, "raw_events", MESSAGE_SCHEMA)
    if group:
        topic = from_offsets(topic, committed_start(spark, base_dir, group))
    topic = topic.withColumn("arrival_ms", message_ms(F.col("timestamp")))
    stop_when_published(spread_live_query(topic, root, SpreadSessionizer(root, gap_ms, flush_ms)), flush_ms)
    last = F.max_by(F.struct("user_id", "event_count", "click_count", "last_event_ms"), "tick_ms")
    return (
        read_published(spark, root).groupBy("session_id").agg(last.alias("s")).groupBy("s.user_id").agg(
            F.sum("s.event_count").alias("events"),
            F.sum("s.click_count").alias("clicks"),
            F.max("s.last_event_ms").alias("last_event_ms"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )


# Ingest, validation and archive ----------------------------------------------------------


def stream_ingest(spark: SparkSession, base_dir: str, legs: int = 3, group: str | None = None) -> DataFrame:
    """Read the raw topic as a stream with the source's fixed schema, exactly once.

    Starts from the earliest message; with ``group`` from that consumer group's
    committed offsets, and at the log's end where it has none.
    """
    root = run_dir(spark, "stream_ingest")

    def start(src: str):
        m = _raw_stream(spark, src)
        if group:
            m = from_offsets(m, committed_start(spark, base_dir, group))
        out = m.select("partition", "offset", F.col("key").cast("string").alias("key"), "value", "arrival_ms")
        return [_file_sink(out, root, "messages")]

    replay_legs(spark, read_messages(spark, base_dir), root, MESSAGE_SCHEMA, "user_id", "timestamp",
                start, legs=legs, end_marker=False)
    return spark.read.parquet(f"{root}/messages")


def _validated(spark: SparkSession, base_dir: str, job: str, legs: int) -> DataFrame:
    """Stream the raw topic into one table by outcome and arrival date.

    Its part ``outcome=rejected`` is the quarantine, with bytes and reasons. One
    query writes all outcomes, so each message is decoded once.
    """
    root = run_dir(spark, job)

    def start(src: str):
        rows = decode.storable(decode.classify_messages(_raw_stream(spark, src)))
        rows = rows.withColumn("arrival_date", utc_date(F.col("arrival_ms")))
        return [_file_sink(rows, root, "messages", ["outcome", "arrival_date"])]

    replay_legs(spark, read_messages(spark, base_dir), root, MESSAGE_SCHEMA, "user_id", "timestamp",
                start, legs=legs, end_marker=False)
    return spark.read.parquet(f"{root}/messages").where(F.col("outcome") == decode.ACCEPTED)


def stream_validate(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Validate the raw topic as it streams: typed events on, rejects quarantined."""
    return _validated(spark, base_dir, "stream_validate", legs).select(*decode.EVENT_COLUMNS)


def archive_events(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Ingest job: validated events appended to an archive partitioned by arrival date."""
    return _validated(spark, base_dir, "archive_events", legs).select(*decode.EVENT_COLUMNS, "arrival_date")


# Gap sessions as a stream ----------------------------------------------------------------


def stream_gap_sessions(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Gap sessions kept up to date from the archive streamed in arrival order.

    Each micro-batch is folded into the stored session table as a run named for its
    batch id, so a replayed batch changes nothing and late events rewrite only their visitor.
    """
    root = run_dir(spark, "stream_gap_sessions")
    table = GapSessionTable(spark, f"{root}/sessions", ARCHIVE_ORDER)

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = gap.with_event_time(batch.where(F.col("user_id").isNotNull()))
        if not rows.isEmpty():
            table.add(rows, str(batch_id))

    def start(src: str):
        q = (
            _stream(spark, src, VISITOR_EVENT_SCHEMA)
            .writeStream.foreachBatch(fold)
            .option("checkpointLocation", f"{root}/checkpoints/gap")
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    replay_legs(spark, read_visitor_events(spark, base_dir), root, VISITOR_EVENT_SCHEMA,
                "user_id", "arrival_ms", start, legs=legs, end_marker=False)
    return table.sessions()


def stream_watermarked_gap_sessions(
    spark: SparkSession, base_dir: str, gap_ms: int = GAP_MS, wait: str = "10 minutes", legs: int = 2
) -> DataFrame:
    """Gap sessions on event time with a bounded wait for late events.

    ``session_window`` with a gap one millisecond under the limit (an exact
    30-minute pause splits); finished sessions only, in append mode; events
    behind the watermark are dropped, which is the trade this job makes.
    """
    root = run_dir(spark, "stream_watermarked_gap_sessions")

    def start(src: str):
        s = _stream(spark, src, VISITOR_EVENT_SCHEMA)
        ts = F.coalesce(F.col("ts_ms"), F.col("arrival_ms"))
        ev = s.select(
            "user_id", ts.alias("ts_ms"), F.timestamp_millis(ts).alias("event_ts")
        ).withWatermark("event_ts", wait)
        out = ev.groupBy("user_id", F.session_window("event_ts", f"{gap_ms - 1} milliseconds").alias("w")).agg(
            F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("last_event_ms"), F.count(F.lit(1)).alias("event_count")
        ).where(F.col("user_id").isNotNull()).drop("w")
        return [_file_sink(out, root, "sessions")]

    table = read_visitor_events(spark, base_dir)
    replay_legs(spark, table, root, VISITOR_EVENT_SCHEMA, "user_id", "arrival_ms",
                start, legs=legs)
    return spark.read.parquet(f"{root}/sessions")


def stream_live_clock_feed(
    spark: SparkSession, base_dir: str, gap_ms: int = 3_000, flush_ms: int = 1_000
) -> DataFrame:
    """The live feed on the processing-time clock, until every session has closed.

    Arrival is when the job reads a message and ticks fire by wall clock, so
    the output depends on timing; short limits let a run show both OPEN
    snapshots and closes.
    """
    root = run_dir(spark, "stream_live_clock_feed")
    archive = _table_stream(spark, base_dir, "visitor_events", VISITOR_EVENT_SCHEMA)
    publish = partial(snapshot_rows, flush_ms=flush_ms, order=("seq",))
    sessionizer = SpreadSessionizer(root, gap_ms, flush_ms, ("seq",), publish)
    # Events dated ahead keep their sessions open; the others close within the gap and a flush.
    stop_when_published(spread_live_query(archive, root, sessionizer, "500 milliseconds"), gap_ms + flush_ms)
    return spark.read.parquet(f"{root}/feed").select([f.name for f in EMISSION if f.name not in ("events", "first_arrival_ms")])


# Feed consumers as streams -----------------------------------------------------------------


def _feed_stream(spark: SparkSession, src: str) -> DataFrame:
    return feed.parse_feed(_stream(spark, src, MESSAGE_SCHEMA))


def _replay_feed(spark: SparkSession, base_dir: str, root: str, start, legs: int, end_marker: bool = False) -> None:
    table = read_messages(spark, base_dir, "session_feed")
    replay_legs(spark, table, root, MESSAGE_SCHEMA, "user_id", "timestamp", start, legs=legs,
                end_marker=end_marker)


def stream_feed_dedupe(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Keep the earliest copy of each feed message as they stream in.

    The table of kept messages is the memory of what was seen, so it grows with the
    distinct messages. A batch that is replayed replaces what it wrote before.
    """
    root = run_dir(spark, "stream_feed_dedupe")
    table = f"{root}/dedupe"

    def keep(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("readable")
        first = F.min(
            F.struct(
                "emitted_ms", "partition", "offset",
                *[F.when(ok, F.col(c)).alias(c) for c in ("session_id", "status", "event_count")],
            )
        )
        new = batch.where(F.col("digest").isNotNull()).groupBy("digest").agg(first.alias("m")).select("digest", "m.*")
        if store.exists(batch.sparkSession, table):
            seen = batch.sparkSession.read.parquet(table).where(F.col("batch") != batch_id)
            new = new.join(seen.select("digest"), "digest", "left_anti")
        store.overwrite_partitions(new.withColumn("batch", F.lit(batch_id)), table, ["batch"])

    def start(src: str):
        q = (
            _feed_stream(spark, src)
            .writeStream.foreachBatch(keep)
            .option("checkpointLocation", f"{root}/checkpoints/dedupe")
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    _replay_feed(spark, base_dir, root, start, legs)
    return spark.read.parquet(table).select("partition", "offset", "emitted_ms", "session_id", "status", "event_count")


def stream_session_upsert(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Upsert each micro-batch of the feed into the session table by session id.

    The merge is the idempotent maximum of ``plans.jobs.merge_feed_day``, so
    a batch replayed after a failure changes nothing.
    """
    from sessionflow.plans.jobs import merge_feed_day

    root = run_dir(spark, "stream_session_upsert")
    table = f"{root}/sessions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_feed_day(batch.sparkSession, table, batch)

    def start(src: str):
        q = (
            _stream(spark, src, MESSAGE_SCHEMA)
            .writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{root}/checkpoints/upsert")
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    _replay_feed(spark, base_dir, root, start, legs)
    return spark.read.parquet(table).select(
        "session_id", "user_id", "status", "event_count", "first_event_ms", "last_event_ms", "emitted_ms"
    )


def live_open_sessions_by_minute(spark: SparkSession, base_dir: str, legs: int = 3) -> DataFrame:
    """Per minute of the feed: sessions reported open, closed, and messages.

    Each batch adds its own counts by minute, session and status, and a replayed
    batch replaces them; so the job keeps no state, and late copies count in their minute.
    """
    root = run_dir(spark, "live_open_sessions_by_minute")
    table = f"{root}/minutes"

    def add(batch: DataFrame, batch_id: int) -> None:
        minute = floor_to(F.col("emitted_ms"), MINUTE_MS).alias("minute_start")
        counts = batch.groupBy(minute, "session_id", "status").agg(F.count(F.lit(1)).alias("messages"))
        counts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    def start(src: str):
        q = (
            _feed_stream(spark, src).where(F.col("readable"))
            .writeStream.foreachBatch(add)
            .option("checkpointLocation", f"{root}/checkpoints/minutes")
            .trigger(availableNow=True)
            .start()
        )
        return [q]

    _replay_feed(spark, base_dir, root, start, legs)
    return spark.read.parquet(table).groupBy("minute_start").agg(
        F.count_distinct(F.when(F.col("status") == "OPEN", F.col("session_id"))).alias("open_sessions"),
        F.count_distinct(F.when(F.col("status") == "CLOSED", F.col("session_id"))).alias("closed_sessions"),
        F.sum("messages").alias("messages"),
    )
