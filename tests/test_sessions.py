"""Session rules: the timing cases, a property test and window invariants."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tick_model import model_emissions
from sessionflow.operators import gap, tick

# (arrival_ms, ts_ms) per case; expected tick sessions are
# (event count, last event time, closing tick, OPEN rows), then gap sessions.
TIMING = {
    "single": ([(0, 0)], [(1, 0, 1800000, 29)], 1),
    "under": ([(0, 0), (1799999, 1799999)], [(2, 1799999, 3600000, 59)], 1),
    "exact": ([(0, 0), (1800000, 1800000)], [(1, 0, 1800000, 29), (1, 1800000, 3600000, 29)], 2),
    "past": ([(0, 0), (10000, 10000), (1830000, 1830000)], [(3, 1830000, 3660000, 60)], 2),
    "out_of_order": ([(100000, 100000), (110000, 50000)], [(2, 100000, 1900000, 29)], 1),
    "backlog": ([(10000000, 0), (10000001, 7200000)], [(2, 7200000, 10060000, 0)], 2),
    "late_after_close": ([(0, 0), (2000000, 5000)], [(1, 0, 1800000, 29), (1, 5000, 2040000, 0)], 1),
    "future": ([(0, 3600000)], [(1, 3600000, 5400000, 89)], 1),
    "duplicate": ([(0, 0), (0, 0)], [(2, 0, 1800000, 29)], 1),
}


def _events(spark, cases):
    rows, seq = [], 0
    for user, evs in cases.items():
        for a, t in evs:
            rows.append((user, seq, a, t, "PAGE_VIEW"))
            seq += 1
    return spark.createDataFrame(rows, "user_id string, seq long, arrival_ms long, ts_ms long, event_type string")


def test_timing_cases(spark):
    df = _events(spark, {k: v[0] for k, v in TIMING.items()})
    s = tick.tick_sessions(tick.assign_ticks(df, split_ms=1_000_000))
    got = {}
    for r in s.orderBy("user_id", "session_no").collect():
        got.setdefault(r.user_id, []).append((r.event_count, r.last_event_ms, r.close_ms, r.open_snapshots))
    g = {r.user_id: r["count"] for r in gap.gap_sessions(df).groupBy("user_id").count().collect()}
    for user, (_, expected, gap_count) in TIMING.items():
        assert got[user] == expected, user
        assert g[user] == gap_count, user


def test_gap_rule_exact_limit_splits(spark):
    df = _events(spark, {"u": [(0, 0), (1, 1_799_999), (2, 3_599_999), (3, 5_400_000)]})
    s = gap.gap_sessions(df).orderBy("session_no").collect()
    # 1,799,999 -> 3,599,999 is exactly the limit and splits; 3,599,999 -> 5,400,000 is one ms over it.
    assert [(r.start_ms, r.last_event_ms, r.event_count) for r in s] == [
        (0, 1_799_999, 2),
        (3_599_999, 3_599_999, 1),
        (5_400_000, 5_400_000, 1),
    ]


visitor_events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", " a"]),
        st.integers(0, 8_000_000),
        st.integers(-4_000_000, 4_000_000),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(visitor_events, st.sampled_from([60_000, 600_000, 5_000_000]))
def test_tick_rule_matches_model(spark, evs, split_ms):
    rows = [(u, i, a, max(0, a + d), None) for i, (u, a, d) in enumerate(evs)]
    df = spark.createDataFrame(rows, "user_id string, seq long, arrival_ms long, ts_ms long, event_type string")
    a = tick.assign_ticks(df, split_ms=split_ms)
    got = sorted(tuple(r) for r in tick.snapshots(a).drop("k").collect())
    expected, assignment = model_emissions([(u, ar, s, t) for u, s, ar, t, _ in rows])
    assert got == sorted(expected)
    assert {r.seq: (r.user_id, r.session_no) for r in a.collect()} == assignment


def test_split_width_does_not_change_sessions(spark, sf001):
    from sessionflow.plans.visitors import events

    ev = events(spark, sf001)
    cols = ["seq", "session_no", "position", "k_first", "k_close", "k_last", "session_last_ms"]
    a = sorted(tuple(r) for r in tick.assign_ticks(ev, split_ms=60_000).select(*cols).collect())
    b = sorted(tuple(r) for r in tick.assign_ticks(ev, split_ms=86_400_000 * 30).select(*cols).collect())
    assert a == b


def test_extreme_event_times_leave_other_sessions_alone(spark):
    # Made-up events: two visitors whose clocks are broken, and one whose clock is right.
    df = _events(spark, {"a": [(0, 2**63 - 1), (5, 5)], "b": [(0, -(2**63)), (9, 9)], "c": [(0, 0)]})
    s = {(r.user_id, r.session_no): r for r in tick.tick_sessions(tick.assign_ticks(df)).collect()}
    assert s["c", 1].close_ms == 1_800_000 and s["a", 1].last_event_ms == 2**63 - 1
    assert s["a", 1].event_count == s["b", 1].event_count == 2
    assert gap.gap_sessions(df).count() == 5


def test_ticks_of_a_far_dated_event_are_expanded_in_blocks(spark):
    df = _events(spark, {"a": [(0, 200_000 * 60_000)]})
    snaps = tick.snapshots(tick.assign_ticks(df))
    assert snaps.count() == snaps.select("tick_ms").distinct().count() == 200_030
