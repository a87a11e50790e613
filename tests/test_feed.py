"""Audit of the session feed's promises."""

from pyspark.sql import functions as F

from sessionflow.plans import feed


def test_each_broken_promise_is_counted(spark):
    # Made-up snapshots: (session, status, last event time, events as (time, visitor)), in order of emission.
    a, b, c = (1, "u"), (2, "u"), (3, "u")
    rows = [
        ("good", "OPEN", None, []), ("good", "OPEN", 1, [a]), ("good", "CLOSED", 2, [a, b]),
        ("shrinks", "OPEN", 2, [a, b]), ("shrinks", "OPEN", 1, [a]), ("shrinks", "OPEN", 3, [a, b, c]),
        ("differs", "OPEN", 1, [a]), ("differs", "OPEN", 2, [a, b]), ("differs", "OPEN", 3, [b, c]),
        ("last", "OPEN", 9, [a]),
        ("mixed", "OPEN", 1, [a]), ("mixed", "OPEN", 2, [a, (2, "v")]),
        ("goes_on", "CLOSED", 1, [a]), ("goes_on", "OPEN", 2, [a, b]), ("goes_on", "CLOSED", 3, [a, b, c]),
    ]
    df = spark.createDataFrame(
        [(s, st, last, [(t, u, None) for t, u in ev], str(i), i, 0, i) for i, (s, st, last, ev) in enumerate(rows)],
        "session_id string, status string, last_event_ms long, events array<struct<timestamp:long,userId:string,"
        "eventType:string>>, digest string, emitted_ms long, partition int, offset long",
    ).withColumn("user_id", F.get("events", F.lit(0))["userId"])
    got = {(r.session_id, r.problem): r.detail for r in feed.broken_promises(df).collect()}
    assert got == {
        ("shrinks", "not_prefix"): 1, ("differs", "not_prefix"): 2, ("last", "bad_last"): 1, ("mixed", "mixed_visitors"): 1,
        ("goes_on", "after_close"): 2, ("goes_on", "many_closed"): 2,
    }
