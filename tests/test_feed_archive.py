"""The feed archive gives back every message and stores each event once."""

from pyspark.sql import functions as F

from compare import data_dir
from sessionflow.plans import feed
from sessionflow.plans.feed_archive import FeedArchive, archive_session_feed


def _rows(df):
    return sorted(map(str, df.collect()))


def test_restored_messages_equal_the_topic(spark, tmp_path):
    base = data_dir("sf0.001")
    want = feed.messages(spark, base).select("partition", "offset", F.unix_millis("timestamp").alias("emitted_ms"), "key", "value")
    assert _rows(archive_session_feed(spark, base, str(tmp_path))) == _rows(want)
    assert _rows(archive_session_feed(spark, base, str(tmp_path))) == _rows(want)
    events = spark.read.parquet(str(tmp_path / "archive" / "events"))
    sizes = feed.snapshots(spark, base).groupBy("session_id").agg(F.max("event_count").alias("n")).agg(F.sum("n")).first()[0]
    assert events.count() == events.select("session_id", "position").distinct().count() <= sizes


def test_sessions_go_on_over_days_and_odd_messages_stay_whole(spark, tmp_path):
    # Made-up feed of one session over three days, with messages that can't be rebuilt from its events.
    def body(times, status="OPEN", name="s", space=""):
        events = ",".join(f'{{"timestamp":{t},"userId":"ü\\"","eventType":null}}' for t in times)
        return f'{{"events":[{events}],{space}"lastEventTimestamp":{max(times, default=0)},"status":"{status}","id":"{name}"}}'.encode()

    days = [
        [body([1]), body([1, 2]), body([1, 2]), b"", None, b"{"],
        [body([1, 2, 3]), body([1]), body([1, 9, 3]), body([1, 2, 3], space=" "), body([]), body([4], name="t")],
        [body([1, 2, 3, 5], "CLOSED"), body([7, 7, 7, 7, 7]), body([1, 2]), b"\xff"],
    ]
    archive, rows = FeedArchive(spark, str(tmp_path)), []
    schema = "partition int, offset long, ms long, key binary, value binary"
    for day, values in enumerate(days):
        own = [(0, 10 * day + i, day * 86_400_000 + i, None if i else b"k", v) for i, v in enumerate(values)]
        rows += own
        archive.add(spark.createDataFrame(own, schema).withColumn("timestamp", F.timestamp_millis("ms")), day)
    want = spark.createDataFrame(rows, schema).withColumnRenamed("ms", "emitted_ms")
    assert _rows(archive.messages()) == _rows(want)
    stored = spark.read.parquet(str(tmp_path / "events")).groupBy("session_id").count().collect()
    whole = {bytes(r.value) for r in spark.read.parquet(str(tmp_path / "whole")).where("value IS NOT NULL").collect()}
    assert {r.session_id: r["count"] for r in stored} == {"s": 4, "t": 1}
    assert whole == {b"", b"{", b"\xff", days[1][2], days[1][3], days[2][1]}


def test_each_date_reads_only_its_own_messages(spark, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(FeedArchive, "add", lambda self, messages, day: read.append(set(messages.inputFiles())))
    archive_session_feed(spark, data_dir("sf0.001"), str(tmp_path))
    assert len(read) > 1 and sum(map(len, read)) == len(set().union(*read))


def test_messages_are_parsed_again_only_if_they_may_add_events(spark, tmp_path):
    # Made-up places and event lists, the latter known by their marks: session "old" has two stored events, "new" none.
    schema = "partition int, offset long, session_id string, event_count int, mark_a long, mark_b long"
    rows = [(0, 0, "new", 1, 1, 1), (0, 1, "new", 2, 2, 2), (0, 2, "old", 2, 3, 3), (0, 3, "old", 3, 4, 4), (0, 4, "old", 4, 5, 5)]
    heads = spark.createDataFrame([("old", 2, 3, 3, 0)], "session_id string, stored int, head_a long, head_b long, since int")
    found = FeedArchive(spark, str(tmp_path))._extending(spark.createDataFrame(rows, schema), heads)
    assert sorted(r.offset for r in found.collect()) == [1, 3, 4]
