"""Jobs that write tables, and streaming jobs against their batch forms."""

import json
import random
import time
import weakref
from unittest.mock import MagicMock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of
from sessionflow.functions.wire import session_fields
from sessionflow.operators import decode, tick
from sessionflow.plans import feed, jobs, messages, visitors
from sessionflow.sources import store
from sessionflow.streaming import jobs as streams
from sessionflow.streaming.ordering import in_order
from sessionflow.streaming.processor import TickSessionizer


def _same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    return rows_of(pa, pa.columns) == rows_of(pb, pa.columns)


def test_upsert_rerun_of_a_day_is_a_no_op(spark, tmp_path):
    base = data_dir("sf0.001")
    table = str(tmp_path / "sessions")
    out = jobs.upsert_sessions(spark, base, table)
    msgs = feed.messages(spark, base)
    first_day = msgs.select(F.min(F.to_date("timestamp"))).first()[0]
    jobs.merge_feed_day(spark, table, msgs.where(F.to_date("timestamp") == F.lit(first_day)))
    again = spark.read.parquet(table).select(*out.columns)
    assert _same(again, feed.latest_session_state(spark, base))


def test_days_may_be_merged_in_any_order(spark, tmp_path):
    msgs = feed.messages(spark, data_dir("sf0.001"))
    table = str(tmp_path / "sessions")
    days = [r[0] for r in msgs.select(F.to_date("timestamp")).distinct().collect()]
    for day in sorted(days, reverse=True)[-4:]:
        jobs.merge_feed_day(spark, table, msgs.where(F.to_date("timestamp") == F.lit(day)), shards=3)
    got = spark.read.parquet(table)
    assert got.count() == got.select("session_id").distinct().count() > 0


def test_stream_sessionizer_equals_replay(spark):
    base = data_dir("sf0.001")
    assert _same(streams.sessionize_restart(spark, base, legs=3), jobs.replay_session_feed(spark, base))


def test_stream_goes_on_from_history(spark):
    base = data_dir("sf0.001")
    whole = jobs.replay_session_feed(spark, base)
    open_at = [r.tick_ms for r in whole.where("status = 'OPEN'").select("tick_ms").orderBy("tick_ms").collect()]
    cutover = open_at[len(open_at) * 3 // 4]
    want = whole.where(F.col("tick_ms") >= cutover)
    assert _same(streams.bootstrap_live_state(spark, base, cutover, legs=3), want)
    before = whole.where(F.col("tick_ms") < cutover).select("session_id")
    assert want.join(before, "session_id", "left_semi").count() > 0


def test_cutover_is_the_last_midnight(spark):
    base = data_dir("sf0.001")
    last = messages.read_messages(spark, base).agg(F.max("arrival_ms")).first()[0]
    want = jobs.replay_session_feed(spark, base).where(F.col("tick_ms") >= last - last % 86_400_000)
    assert _same(streams.bootstrap_live_state(spark, base, legs=1), want)


def test_stream_validate_equals_decode(spark):
    base = data_dir("sf0.001")
    assert _same(streams.stream_validate(spark, base), messages.decode_events(spark, base))


def test_streamed_dedupe_keeps_the_earliest_copy(spark):
    base = data_dir("sf0.001")
    assert _same(streams.stream_feed_dedupe(spark, base), feed.feed_dedupe(spark, base))


@pytest.mark.parametrize("streamed, batch", [
    (streams.stream_gap_sessions, visitors.gap_sessions),
    (streams.stream_session_upsert, feed.latest_session_state),
])
def test_streamed_tables_equal_batch(spark, streamed, batch):
    base = data_dir("sf0.001")
    assert _same(streamed(spark, base), batch(spark, base))


def test_published_messages_hold_every_emission(spark):
    base = data_dir("sf0.001")
    sent = streams.stream_publish(spark, base)
    assert _same(sent, jobs.replay_session_feed(spark, base).select(*sent.columns))


def test_archive_holds_decoded_events_by_date(spark):
    base = data_dir("sf0.001")
    assert _same(streams.archive_events(spark, base).drop("arrival_date"), messages.decode_events(spark, base))


def test_ingest_starts_at_the_chosen_offsets(spark):
    base = data_dir("sf0.001")
    whole = streams.stream_ingest(spark, base)
    assert whole.count() == whole.select("partition", "offset").distinct().count() == messages.read_messages(spark, base).count()
    resumed = streams.stream_ingest(spark, base, group="sessionizer-old").select("partition", "offset", "arrival_ms", "value")
    assert _same(resumed, messages.resume_from_committed(spark, base, "sessionizer-old"))


def test_open_sessions_by_minute(spark):
    base = data_dir("sf0.001")
    got = streams.live_open_sessions_by_minute(spark, base).toPandas()
    m = F.floor(F.col("emitted_ms") / 60_000) * 60_000
    snaps = feed.snapshots(spark, base).select(m.alias("minute_start"), "status", "session_id").toPandas()
    for minute, rows in snaps.groupby("minute_start"):
        own = got[got.minute_start == minute].iloc[0]
        count = rows.groupby("status").session_id.nunique()
        assert (own.open_sessions, own.closed_sessions, own.messages) == (count.get("OPEN", 0), count.get("CLOSED", 0), len(rows))
    assert len(got) == snaps.minute_start.nunique()


def test_long_messages_are_stored_in_small_groups(spark, tmp_path):
    # Made-up clicks of one visitor within a session; each snapshot repeats all events before it.
    events = spark.range(30_000).select(
        F.lit("v").alias("user_id"), (F.col("id") * 100).alias("arrival_ms"), (F.col("id") * 100).alias("ts_ms"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.sha2(F.col("id").cast("string"), 256).alias("event_type"),
    )
    sent = jobs.tick_feed(events)
    plan = sent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("collect_list")
    assert "Join" not in plan[: plan.index("collect_list")]
    sent.coalesce(1).write.options(**store.LARGE_VALUES).parquet(str(tmp_path / "feed"))
    (part,) = (tmp_path / "feed").glob("*.parquet")
    stored = pq.ParquetFile(part).metadata
    assert stored.num_rows == 80 and max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) < 40_000_000


def test_long_session_is_written_by_several_tasks(spark):
    # Made-up clicks: one visitor whose session lasts for hours and has an event dated two months ahead, and some short sessions.
    rows = [("long" if i % 9 else f"u{i}", i * 20_000, i * 20_000 + (5_000_000_000 if i == 700 else 0), i % 3, i, None) for i in range(900)]
    events = spark.createDataFrame(rows, "user_id string, arrival_ms long, ts_ms long, partition int, offset long, event_type string")
    placed = tick.assign_ticks(events, order=jobs.RAW_ORDER)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would else be put together
    sent = jobs.feed_of(placed, part_events=50).withColumn("task", F.spark_partition_id()).where("user_id = 'long' AND tick_ms < 20000000").toPandas()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sent.task.nunique() > 2
    mine = [r for r in rows if r[0] == "long"]
    for tick_ms, value in zip(sent.tick_ms, sent.value):
        want = [{"timestamp": r[2], "userId": "long", "eventType": None} for r in mine if r[1] < tick_ms]
        assert json.loads(value)["events"] == want
    assert sorted(sent.tick_ms) == list(range(mine[0][1] + 60_000, 20_000_000, 60_000))
    assert jobs.feed_of(placed, part_events=50).where("user_id = 'long'").count() == tick.snapshots(placed).where("user_id = 'long'").count() > tick.TICK_BLOCK


def test_messages_say_what_was_sent(spark):
    # Made-up visitor ids that look like parts of a message.
    ids = ['a"b\\', ',"eventType":"BUTTON_CLICK"}', '{"timestamp":1', 'ü]}', '","lastEventTimestamp":7']
    rows = [(u, i, 5 * i, 0, 10 * n + i, "BUTTON_CLICK" if i else None) for n, u in enumerate(ids) for i in range(3)]
    events = spark.createDataFrame(rows, "user_id string, arrival_ms long, ts_ms long, partition int, offset long, event_type string")
    sent = jobs.tick_feed(events)
    names = ["session_id", "user_id", "status", "event_count", "last_event_ms"]
    fields = session_fields(F.col("value"))
    assert _same(sent.select(*[fields[c].alias(c) for c in names]), sent.select(*names))
    assert {r[0] for r in sent.select(fields["click_count"]).collect()} == {2}


def test_second_start_goes_on_from_the_first_commit(spark, tmp_path):
    base, commits = data_dir("sf0.001"), str(tmp_path / "offsets")
    assert messages.resume_from_committed(spark, base, "sessionizer-old", commit_dir=commits).count() > 0
    assert messages.resume_from_committed(spark, base, "sessionizer-old", commit_dir=commits).count() == 0


def test_live_job_opens_and_closes_a_session(spark, tmp_path):
    # Made-up click of one visitor; the limits are short so that the wall clock closes the session.
    now = int(time.time() * 1000)
    body = f'{{"timestamp": {now + 4000}, "userId": "a", "eventType": "BUTTON_CLICK"}}'.encode()
    row = spark.createDataFrame([(None, body, "t", 0, 0, now)], "key binary, value binary, topic string, partition int, offset long, ms long")
    topic = row.withColumn("timestamp", F.timestamp_millis("ms")).withColumn("timestampType", F.lit(0)).drop("ms")
    topic.write.parquet(str(tmp_path / "raw_events.parquet"))
    root = str(tmp_path / "job")
    stream = spark.readStream.schema(topic.schema).parquet(str(tmp_path / "raw_events.parquet"))
    rejects, sessions = streams.sessionizer_queries(
        spark, stream, root, live=True, every="500 milliseconds", gap_ms=12_000, flush_ms=2_000
    )
    streams.stop_when_published(sessions, 18_000)
    rejects.stop()
    sent = [r.status for r in streams.read_published(spark, root).orderBy("tick_ms").collect()]
    assert sent[0] == "OPEN" and sent[-1] == "CLOSED" and sent.count("CLOSED") == 1


def test_live_clock_feed_ends_with_closed_sessions(spark):
    last = streams.stream_live_clock_feed(spark, data_dir("sf0.001")).groupBy("user_id", "session_no").agg(
        F.max_by("status", "tick_ms").alias("status")
    )
    assert last.where("status = 'CLOSED'").count() > 0


def test_live_job_publishes_every_event_once(spark):
    base = data_dir("sf0.001")
    got = streams.live_visitor_totals(spark, base, flush_ms=5_000).drop("sessions")
    events = messages.decode_events(spark, base)
    assert _same(got, events.groupBy("user_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "BUTTON_CLICK").alias("clicks"),
        F.max("ts_ms").alias("last_event_ms"),
    ))


def test_heavy_visitors_are_found_within_the_error(spark):
    base = data_dir("sf0.01")
    counts = messages.decode_events(spark, base).groupBy("user_id").count().toPandas().set_index("user_id")["count"]
    n = counts.sum()
    got = {r.user_id: r.events_est for r in messages.approx_heavy_visitors(spark, base).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(abs(est - counts[u]) <= 0.001 * n and counts[u] >= 0.005 * n for u, est in got.items())


def test_rows_are_sorted_in_runs():
    rows = [(random.Random(i).randrange(50), i) for i in range(5000)]
    for most in (3, 100, 5000, 9000):
        assert list(in_order(rows, lambda r: r[:1], most)) == sorted(rows)


def test_one_visitors_rows_are_never_held_as_one_frame():
    seen, most = [], 0

    def frames():
        nonlocal most
        for i in reversed(range(40)):
            frame = pd.DataFrame({"arrival_ms": [i, i], "seq": [1, 0], "ts_ms": i, "event_json": "{}", "candidate_id": [f"{i}b", f"{i}a"]})
            seen.append(weakref.ref(frame))
            most = max(most, sum(f() is not None for f in seen))
            yield frame
            del frame

    job = TickSessionizer()
    job.init(MagicMock())
    job.header.exists.return_value = False
    assert list(job.handleInputRows(("v",), frames(), None)) == []
    saved = job.header.update.call_args[0][0]
    assert "0a" in saved and 80 in saved and most <= 3
