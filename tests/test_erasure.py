"""Erased visitors leave both archives, damaged messages included, and nothing else does."""

import json
import re

from compare import data_dir
from sessionflow.plans.erasure import erase, erase_visitors

SCHEMA = "key binary, value binary, partition int, offset long, timestamp timestamp, extra int"


def _topic(spark, values):
    return spark.createDataFrame([(k, v, 0, i, None, i) for i, (k, v) in enumerate(values)], SCHEMA)


def test_messages_belong_to_whom_they_name(spark, tmp_path):
    # Made-up messages, some damaged on purpose.
    events = [
        (None, b'{"timestamp":1,"userId":"ann"}'), (None, b'{"timestamp":1,"userId":"ann"}'), (None, b'{"userId":"ann","odd":1}'),
        (b"ann", b'{"timestamp":1,"userId":"bob"}'), (None, b'{"userId":1.50}'), (None, b'{"userId":"ann"'), (b"x-ann", b"\xff"),
        (None, b"joanna ann2 annx"), (None, "é a.b\\E, é".encode()), (b"ann", None), (None, None), (None, b'{"userId":null,"eventType":"bob 7"}'),
        (None, b"bob"), (None, b'{"userId":"Ann"}'),
    ]

    def snapshot(names, session):
        return json.dumps({"events": [{"timestamp": 1, "userId": n, "eventType": None} for n in names], "lastEventTimestamp": 1, "status": "OPEN", "id": session}).encode()

    feed = [(None, snapshot(["ann", "bob 7"], "s")), (None, snapshot(["ann"], "s")), (None, snapshot(["ann"], "t")), (None, snapshot(["zoe"], "ann")), (None, snapshot(["ann"], "u")[:-9])]
    ids = spark.createDataFrame([(x,) for x in ["ann", "ann", "1.50", "a.b\\E", "é", "bob 7", "nobody", "", None]], "user_id string")
    topics = _topic(spark, events), _topic(spark, feed)
    got = {r[0]: tuple(r[1:]) for r in erase(*topics, ids, str(tmp_path / "a")).collect()}
    assert got == {"ann": (6, 4, 2), "1.50": (1, 0, 0), "a.b\\E": (1, 0, 0), "é": (1, 0, 0), "bob 7": (1, 1, 1), "nobody": (0, 0, 0)}
    kept = [spark.read.parquet(str(tmp_path / "a" / t)) for t in ("events", "feed")]
    assert sorted(r.extra for r in kept[0].collect()) == [3, 7, 10, 12, 13] and [r.extra for r in kept[1].collect()] == [3]
    assert kept[0].columns == topics[0].columns
    again = erase(*kept, ids, str(tmp_path / "b")).collect()
    assert len(again) == 6 and not any(sum(r[1:]) for r in again)


def test_report_accounts_for_every_removed_message(spark, tmp_path):
    base = data_dir("sf0.001")
    got = erase_visitors(spark, base, str(tmp_path)).collect()
    ids = [r.user_id for r in got]
    assert ids and all(re.match("[a-f]", i) for i in ids)
    for name, topic in (("events", "trial_events"), ("feed", "trial_feed")):
        kept = [bytes(r.value or b"") for r in spark.read.parquet(str(tmp_path / name)).collect()]
        count = spark.read.parquet(f"{base}/{topic}.parquet").count()
        removed = sum(r.input_messages if name == "events" else r.feed_messages for r in got)
        assert 0 < count - len(kept) <= removed
        assert not any(f'"userId":"{i}"'.encode() in v for v in kept for i in ids)
