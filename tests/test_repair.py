"""The captured feed against its topic, held against plain Python over the same messages."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from sessionflow.operators import decode
from sessionflow.operators.feed import same_events
from sessionflow.plans import feed, repair
from sessionflow.sources.tables import read_messages
from tick_model import model_emissions


@pytest.fixture(scope="module")
def topic(spark):
    """Events of the trial topic in arrival order, and its feed's readable messages."""
    base = data_dir("sf0.01")
    events = decode.decode_events(read_messages(spark, base, "trial_events")).toPandas()
    events = sorted(events.itertuples(index=False), key=lambda e: (e.arrival_ms, e.partition, e.offset))
    sent = defaultdict(list)
    for m in feed.read_table(spark, base, "trial_feed").withColumn("ms", F.unix_millis("timestamp")).collect():
        if m.value:
            body = json.loads(m.value)
            sent[body["id"]].append((m.ms, body))
    return base, events, sent


def _key(events):
    return frozenset(Counter(events).items())


def _latest(messages):
    def rank(m):
        return m[1]["status"] == "CLOSED", len(m[1]["events"]), m[1]["lastEventTimestamp"], -m[0]
    return max(messages, key=rank)[1]


def _pairs(body):
    return [(e["timestamp"], e["eventType"]) for e in body["events"]]


def _sessions(events):
    """Emissions and events by (visitor, session) under the job's rule."""
    emissions, owner = model_emissions([(e.user_id, e.arrival_ms, i, e.ts_ms) for i, e in enumerate(events)])
    own = defaultdict(list)
    for i, e in enumerate(events):
        own[owner[i]].append(e)
    return emissions, own


def test_repaired_feed_holds_exactly_the_right_sessions(spark, topic, tmp_path):
    base, events, sent = topic
    got = repair.repair_feed(spark, base, str(tmp_path)).collect()
    held = Counter()
    for name, messages in sent.items():
        best = _latest(messages)
        held[best["events"][0]["userId"], best["status"], _key(_pairs(best))] += 1
    for r in got:
        if r.action == "retract":
            best = _latest(sent[r.session_id])
            assert (r.event_count, r.last_event_ms) == (len(best["events"]), best["lastEventTimestamp"])
            held[r.user_id, best["status"], _key(_pairs(best))] -= 1
        else:
            body = json.loads(r.value)
            assert body["id"] not in sent and r.session_id is None and r.event_count == len(body["events"])
            held[r.user_id, body["status"], _key(_pairs(body))] += 1
    _, own = _sessions(events)
    right = Counter((u, "CLOSED", _key([(e.ts_ms, e.event_type) for e in es])) for (u, _), es in own.items())
    assert +held == right and min(held.values()) >= 0
    assert {r.action for r in got} == {"publish", "retract"}
    assert spark.read.parquet(str(tmp_path / "feed")).count() == sum(r.action == "publish" for r in got)


def test_equal_sessions_pair_one_to_one(spark):
    # Made-up sessions: three equal ones sent and two right, an open one, and one without a visitor.
    sent = [("u", "a", "CLOSED", "x"), ("u", "b", "CLOSED", "x"), ("u", "c", "CLOSED", "x"), ("u", "d", "OPEN", "y"), (None, "e", "CLOSED", "z")]
    sent = spark.createDataFrame(sent, "user_id string, session_id string, status string, same string")
    sent = sent.withColumns({"event_count": F.lit(1), "last_event_ms": F.lit(5).cast("long")})
    right = [("u", "p", 10, "x"), ("u", "q", 20, "x"), ("u", "r", 30, "y")]
    right = spark.createDataFrame(right, "user_id string, session_id string, tick_ms long, same string")
    right = right.withColumns({"event_count": F.lit(1), "last_event_ms": F.lit(5).cast("long"), "value": F.col("session_id")})
    got = {(r.action, r.session_id, r.close_ms) for r in repair.repairs(sent, right).collect()}
    assert got == {("retract", "c", None), ("retract", "d", None), ("retract", "e", None), ("publish", None, 30)}


def test_event_lists_are_compared_as_multisets(spark):
    lists = [[(1, None), (2, "a")], [(2, "a"), (1, None)], [(2, "a"), (1, None), (1, None)], [(2, None), (1, "a")], []]
    rows = [([(t, "u", e) for t, e in x],) for x in lists]
    df = spark.createDataFrame(rows, "events array<struct<timestamp:bigint,userId:string,eventType:string>>")
    a, b, *others = [r[0] for r in df.select(same_events(F.col("events"))).collect()]
    assert a == b and len({a, *others}) == 4


def test_reconciliation_equals_a_count_by_hand(spark, topic):
    base, events, sent = topic
    end = max(ms for r in sent.values() for ms, _ in r)
    last_any = feed.read_table(spark, base, "trial_feed").agg(F.max(F.unix_millis("timestamp"))).first()[0]
    end = max(end, last_any)
    emissions, own = _sessions(events)
    rows = {}
    for user, t, no, status, count, _ in emissions:
        if t <= end:
            row = rows.setdefault((user, no), {"messages": 0, "close": None, "first": own[user, no][0].arrival_ms})
            row["messages"] += 1
            row["events"] = own[user, no][:count]
            row["close"] = t if status == "CLOSED" else None
    ids = defaultdict(list)
    for messages in sent.values():
        best = _latest(messages)
        user, first = best["events"][0]["userId"], min(ms for ms, _ in messages)
        begun = [no for (u, no), r in rows.items() if u == user and r["first"] <= first]
        ids[user, max(begun, default=None)].append((messages, _pairs(best)))
    want = []
    for key in rows.keys() | ids.keys():
        row, mine = rows.get(key, {"messages": 0, "close": None, "first": None, "events": []}), ids[key]
        there = Counter(p for _, pairs in mine for p in pairs)
        here = Counter((e.ts_ms, e.event_type) for e in row["events"])
        closes = [ms for messages, _ in mine for ms, body in messages if body["status"] == "CLOSED"]
        want.append((
            key[0], row["first"], len(row["events"]), len(mine), there.total(), (here - there).total(), (there - here).total(),
            row["messages"], sum(len(m) for m, _ in mine), row["close"], min(closes, default=None),
        ))
    got = repair.feed_reconciliation(spark, base).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)
    assert any(r.lost_events for r in got) and any(r.extra_events for r in got)
