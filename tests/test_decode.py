"""Decoding and validation of raw messages."""

import pytest

from compare import assert_same, data_dir
from sessionflow.operators.decode import classify_messages
from sessionflow.plans import feed, messages

# Made-up message bodies covering every decoding rule, including broken ones.
CASES = [
    (b'{"timestamp": 5, "userId": "a", "eventType": "PAGE_VIEW"}', "accepted", None, 5, "a", "PAGE_VIEW"),
    (b'{"userId": "a", "eventType": "BUTTON_CLICK"}', "accepted", None, 1000, "a", "BUTTON_CLICK"),
    (b'{"timestamp": null, "userId": "a"}', "accepted", None, 0, "a", None),
    (b'{"timestamp": "42", "userId": "a", "eventType": null}', "accepted", None, 42, "a", None),
    (b'{"timestamp": 7.9, "userId": 123, "eventType": 1}', "accepted", None, 7, "123", "BUTTON_CLICK"),
    (b'{"timestamp": -7.9, "userId": "b", "eventType": 0}', "accepted", None, -7, "b", "PAGE_VIEW"),
    (b'{"timestamp": 1.5e+3, "userId": " A ", "key": "x"}', "accepted", None, 1500, " A ", None),
    (b' \n{"timestamp": 1,\n "userId": "\xc3\xa9"}\t', "accepted", None, 1, "é", None),
    (b'{"timestamp": 7.99999999, "userId": 12.0}', "accepted", None, 7, "12.0", None),
    (b'{"timestamp": 1, "userId": 1.50}', "accepted", None, 1, "1.50", None),
    (b'{"timestamp": 1, "userId" : 1e3}', "accepted", None, 1, "1e3", None),
    (b'{"key":{"userId":7},"timestamp":1,"userId":1.5}', "accepted", None, 1, "1.5", None),
    (b'{"key":[{"userId":7}],"timestamp":1,"userId":10}', "accepted", None, 1, "10", None),
    (b'{"timestamp":1,"userId":-0}', "accepted", None, 1, "-0", None),
    (b'{"timestamp":1,"userId":"a"}}', "rejected", "malformed", None, None, None),
    (b'{"timestamp":1,"userId":"a"} {"x":1}', "rejected", "malformed", None, None, None),
    (b'{"timestamp":1,"userId":"a"},{"x":1}', "rejected", "malformed", None, None, None),
    (b'{"timestamp":1,"userId":"a"}],{"x":1}', "rejected", "malformed", None, None, None),
    (b"null", "skipped", None, None, None, None),
    (b"", "rejected", "malformed", None, None, None),
    (None, "rejected", "malformed", None, None, None),
    (b"{'timestamp': 1, 'userId': 'a'}", "rejected", "malformed", None, None, None),
    (b'[{"timestamp": 1, "userId": "a"}]', "rejected", "malformed", None, None, None),
    (b'{"timestamp": 1, "userId": "a"', "rejected", "malformed", None, None, None),
    (b'{"timestamp": "1.5", "userId": "a"}', "rejected", "malformed", None, None, None),
    (b'{"timestamp": 1, "userId": true}', "rejected", "malformed", None, None, None),
    (b'{"timestamp": 1, "userId": "a\xff"}', "rejected", "malformed", None, None, None),
    (b'{"timestamp": 1, "userId": "a"} trailing', "rejected", "malformed", None, None, None),
    (b'{"timestamp": 1, "userId": "a", "referrer": "x"}', "rejected", "unknown_field", None, None, None),
    (b'{"timestamp": 1, "referrer": "x"}', "rejected", "unknown_field", None, None, None),
    (b'{"timestamp": 1, "eventType": "PAGE_VIEW"}', "rejected", "missing_key", None, None, None),
    (b'{"timestamp": 1, "userId": null}', "rejected", "missing_key", None, None, None),
    (b'{"timestamp": 1, "userId": "a", "eventType": "page_view"}', "rejected", "unknown_type", None, None, None),
    (b'{"timestamp": 1, "userId": "a", "eventType": "PAGE_VIEW "}', "rejected", "unknown_type", None, None, None),
    (b'{"timestamp": 1, "userId": "a", "eventType": 2}', "rejected", "unknown_type", None, None, None),
    (b'{"timestamp": 1, "userId": "a", "eventType": "0"}', "rejected", "unknown_type", None, None, None),
]


def test_decoding_rules(spark):
    rows = [(i, c[0], 1000) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary, arrival_ms long")
    got = {r.offset: r for r in classify_messages(df).collect()}
    for i, (_, outcome, reason, ts, uid, et) in enumerate(CASES):
        r = got[i]
        assert (r.outcome, r.reason) == (outcome, reason), (CASES[i][0], r)
        assert (r.ts_ms, r.user_id, r.event_type) == (ts, uid, et), (CASES[i][0], r)


def test_fail_mode_stops_at_rejected(spark):
    df = spark.createDataFrame([(0, 0, b"{}", 1)], "partition int, offset long, value binary, arrival_ms long")
    from sessionflow.operators.decode import validate_events

    with pytest.raises(Exception):
        validate_events(df, on_error="fail").collect()


@pytest.mark.parametrize("name", ["decode_events", "validate_events", "quarantine_report", "late_event_rate_by_partition"])
def test_raw_queries_match_reference_sql(spark, name):
    base = data_dir("sf0.01")
    assert_same(getattr(messages, name)(spark, base), getattr(messages, name.upper() + "_SQL"), base)


def test_odd_tables_decode(spark):
    base = data_dir("odd")
    assert_same(messages.validate_events(spark, base), messages.VALIDATE_EVENTS_SQL, base)


def test_filters_do_not_parse_again(spark):
    base = data_dir("sf0.001")
    for df in (messages.decode_events(spark, base), feed.decode_session_feed(spark, base)):
        plan = df._jdf.queryExecution().executedPlan().toString().lower().replace("_", "")
        assert "parsejson" in plan and not any("parsejson" in line for line in plan.splitlines() if "- *" in line and "filter " in line)
