"""Sessions by the running job's rule: minute ticks close idle sessions.

Rule. Per visitor, events are taken in arrival order. Ticks fall at
``a0 + k*flush_ms`` for k >= 1, ``a0`` being the visitor's first arrival, and
a tick comes before events arriving in the same millisecond. An event joins
the visitor's open session whatever its event time, else opens one. At each
tick the open session is emitted; it is emitted as CLOSED and ends when the
tick is at least ``gap_ms`` after the greatest event time of its events.

Closed form. With ``hi`` the running maximum event time in arrival order::

    k_first = floor((arrival - a0) / F) + 1          first tick that sees it
    k_close = max(k_first, ceil((hi + G - a0) / F))   closing tick if alone
    is_new  = first event, or k_first > previous event's k_close
    k_last  = min(k_close, next event's k_first - 1)  last tick it is newest

``hi`` needs no reset between sessions: a closed session's maximum is at
least ``G`` older than the close, so it can never delay a later close. An
event yields one snapshot per tick in ``[k_first, k_last]``; the snapshot is
CLOSED exactly at ``k_close``.

Plan. Every quantity above is a prefix scan over a visitor's arrival order.
A plain window partitioned by visitor would put a crawler's whole history in
one task, so each scan runs in two levels: rows are split by (visitor,
arrival bucket of ``split_ms``), scanned locally, summarised per bucket, the
short per-visitor bucket sequence is scanned for carry-ins, and the carry-ins
are joined back on (visitor, bucket), where the large side is already
partitioned. Two rounds are needed: one for ``hi`` and the tick phase, one for
session numbers, positions and session-local maxima, which depend on
``is_new``. No Python runs; the plan stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import FLUSH_MS, GAP_MS
from sessionflow.functions.ids import stable_id
from sessionflow.functions.timeunits import LAST_MS, ceil_div, floor_div

SPLIT_MS = 3_600_000
# Ticks expanded at once. An event dated far ahead keeps its session open for millions of ticks.
TICK_BLOCK = 65_536
# What ``snapshots`` needs of an event beside its visitor, session and ``a0``.
EMISSION_RANGE = ("k_first", "k_last", "k_close", "position", "session_last_ms")

_RUNNING = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


def _kfirst(arrival: Column, a0: Column, flush_ms: int) -> Column:
    return floor_div(arrival - a0, flush_ms) + 1


def _kclose(kfirst: Column, hi: Column, a0: Column, gap_ms: int, flush_ms: int) -> Column:
    known = F.greatest(F.least(hi, F.lit(LAST_MS)), F.lit(-LAST_MS))
    return F.greatest(kfirst, ceil_div(known + F.lit(gap_ms) - a0, flush_ms))


def assign_ticks(
    events: DataFrame,
    key: str = "user_id",
    arrival: str = "arrival_ms",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
    gap_ms: int = GAP_MS,
    flush_ms: int = FLUSH_MS,
    split_ms: int = SPLIT_MS,
    began: str | None = None,
) -> DataFrame:
    """Every input event with its tick-policy session and emission range.

    ``began`` names a column with the arrival of the visitor's very first event, where that is not among ``events``.

    ``ts`` must already be filled (see ``with_event_time``). Adds:
    ``a0``; ``k_first``, ``k_close``, ``k_last`` (tick numbers); ``is_new``;
    ``session_no`` (1 for the visitor's first); ``position`` (1-based place in
    its session, arrival order); ``session_last_ms`` (greatest event time of
    the session up to this event); ``hi_before`` (greatest event time of the
    visitor's earlier arrivals, null for the first).
    """
    if gap_ms <= 0 or flush_ms <= 0 or split_ms <= 0:
        raise ValueError("gap_ms, flush_ms and split_ms must be positive")
    A, T = F.col(arrival), F.col(ts)
    kb = [key, "_ab"]
    ordering = [A, *[F.col(c) for c in order]]
    w_loc = Window.partitionBy(*kb).orderBy(*ordering)
    w_b = Window.partitionBy(key).orderBy("_ab")

    ev = events.where(F.col(key).isNotNull()).withColumn("_ab", floor_div(A, split_ms))

    # Round 1: event-time maximum and tick phase.
    ev = ev.withColumn("_loc_hi", F.max(T).over(w_loc.rowsBetween(*_RUNNING))).withColumn(
        "_loc_hi_before", F.max(T).over(w_loc.rowsBetween(*_BEFORE))
    ).withColumn("_loc_idx", F.row_number().over(w_loc))
    b1 = ev.groupBy(*kb).agg(
        F.min(F.least(A, began) if began else A).alias("_began"), F.min(A).alias("_minA"), F.max(A).alias("_maxA"), F.max(T).alias("_maxT"), F.count(F.lit(1)).alias("_n")
    )
    a0 = F.min("_began").over(Window.partitionBy(key))
    b1 = (
        b1.withColumn("a0", a0)
        .withColumn("_hi_in", F.max("_maxT").over(w_b.rowsBetween(*_BEFORE)))
        .withColumn("_hi_end", F.max("_maxT").over(w_b.rowsBetween(*_RUNNING)))
        .withColumn("_cnt_in", F.coalesce(F.sum("_n").over(w_b.rowsBetween(*_BEFORE)), F.lit(0)))
    )
    last_kclose = _kclose(_kfirst(F.col("_maxA"), F.col("a0"), flush_ms), F.col("_hi_end"), F.col("a0"), gap_ms, flush_ms)
    b1 = (
        b1.withColumn("_kc_in", F.lag(last_kclose).over(w_b))
        .withColumn("_kf_next", F.lead(_kfirst(F.col("_minA"), F.col("a0"), flush_ms)).over(w_b))
        .select(*kb, "a0", "_hi_in", "_cnt_in", "_kc_in", "_kf_next")
    )
    ev = ev.drop("a0").join(b1, kb)
    hi = F.greatest(F.col("_hi_in"), F.col("_loc_hi"))
    ev = (
        ev.withColumn("hi_before", F.greatest(F.col("_hi_in"), F.col("_loc_hi_before")))
        .withColumn("k_first", _kfirst(A, F.col("a0"), flush_ms))
        .withColumn("k_close", _kclose(F.col("k_first"), hi, F.col("a0"), gap_ms, flush_ms))
    )
    prev_kc = F.coalesce(F.lag("k_close").over(w_loc), F.col("_kc_in"))
    next_kf = F.coalesce(F.lead("k_first").over(w_loc), F.col("_kf_next"))
    ev = (
        ev.withColumn("is_new", prev_kc.isNull() | (F.col("k_first") > prev_kc))
        .withColumn(
            "k_last",
            F.when(next_kf.isNull(), F.col("k_close")).otherwise(F.least(F.col("k_close"), next_kf - 1)),
        )
        .withColumn("_gidx", F.col("_cnt_in") + F.col("_loc_idx"))
    )

    # Round 2: session numbers, positions and session-local maxima.
    ev = ev.withColumn("_seg", F.sum(F.col("is_new").cast("int")).over(w_loc.rowsBetween(*_RUNNING))).withColumn(
        "_loc_start", F.max(F.when(F.col("is_new"), F.col("_gidx"))).over(w_loc.rowsBetween(*_RUNNING))
    )
    w_seg = Window.partitionBy(*kb, "_seg").orderBy(*ordering)
    ev = ev.withColumn("_seg_max", F.max(T).over(w_seg.rowsBetween(*_RUNNING)))
    b2 = ev.groupBy(*kb).agg(
        F.max("_seg").alias("_starts"),
        F.max(F.when(F.col("is_new"), F.col("_gidx"))).alias("_last_start"),
        F.max_by("_seg_max", "_gidx").alias("_tail_max"),
        F.max(T).alias("_maxT"),
    )
    has_start = F.col("_starts") > 0
    b2 = b2.withColumn("_grp", F.sum(has_start.cast("int")).over(w_b.rowsBetween(*_RUNNING)))
    contrib = F.when(has_start, F.col("_tail_max")).otherwise(F.col("_maxT"))
    b2 = b2.withColumn(
        "_run", F.max(contrib).over(Window.partitionBy(key, "_grp").orderBy("_ab").rowsBetween(*_RUNNING))
    )
    b2 = (
        b2.withColumn("_sess_in", F.coalesce(F.sum("_starts").over(w_b.rowsBetween(*_BEFORE)), F.lit(0)))
        .withColumn("_start_in", F.max("_last_start").over(w_b.rowsBetween(*_BEFORE)))
        .withColumn("_max_in", F.lag("_run").over(w_b))
        .select(*kb, "_sess_in", "_start_in", "_max_in")
    )
    ev = ev.join(b2, kb)
    start = F.coalesce(F.col("_loc_start"), F.col("_start_in"))
    sess_max = F.when(F.col("_seg") == 0, F.greatest(F.col("_max_in"), F.col("_seg_max"))).otherwise(F.col("_seg_max"))
    ev = (
        ev.withColumn("session_no", (F.col("_sess_in") + F.col("_seg")).cast("int"))
        .withColumn("position", (F.col("_gidx") - start + 1).cast("int"))
        .withColumn("session_last_ms", sess_max)
    )
    return ev.drop(*[c for c in ev.columns if c.startswith("_")])


def tick_sessions(
    assigned: DataFrame,
    key: str = "user_id",
    arrival: str = "arrival_ms",
    ts: str = "ts_ms",
    order: Sequence[str] = ("seq",),
    flush_ms: int = FLUSH_MS,
) -> DataFrame:
    """One row per tick session from ``assign_ticks`` output.

    Columns: key, session_no, session_id, first (struct of the first event's
    arrival and order columns), first_arrival_ms, close_ms, k_first, k_close,
    event_count, last_event_ms, open_snapshots, last_arrival_ms,
    latest_arrival_ts_ms.
    """
    first = F.struct(F.col(arrival).alias("arrival"), *[F.col(c) for c in order])
    sess = assigned.groupBy(key, "session_no").agg(
        F.min(first).alias("first"),
        F.first("a0").alias("a0"),
        F.min("k_first").alias("k_first"),
        F.max("k_close").alias("k_close"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.max(ts).alias("last_event_ms"),
        F.max(arrival).alias("last_arrival_ms"),
        F.max_by(F.col(ts), first).alias("latest_arrival_ts_ms"),
    )
    first_parts = [F.col("first").getField(c) for c in ("arrival", *order)]
    return sess.select(
        key,
        "session_no",
        stable_id(F.lit("tick"), F.col(key), *first_parts).alias("session_id"),
        "first",
        F.col("first.arrival").alias("first_arrival_ms"),
        (F.col("a0") + F.col("k_close") * flush_ms).alias("close_ms"),
        "k_first",
        "k_close",
        "event_count",
        "last_event_ms",
        (F.col("k_close") - F.col("k_first")).alias("open_snapshots"),
        "last_arrival_ms",
        "latest_arrival_ts_ms",
    )


def between(assigned: DataFrame, after_ms: int, until_ms: int, flush_ms: int = FLUSH_MS) -> DataFrame:
    """``assigned`` with only the ticks later than ``after_ms`` and not later than ``until_ms``."""
    first = floor_div(F.lit(after_ms) - F.col("a0"), flush_ms) + 1
    last = floor_div(F.lit(until_ms) - F.col("a0"), flush_ms)
    return assigned.withColumns({"k_first": F.greatest("k_first", first), "k_last": F.least("k_last", last)})


def snapshots(assigned: DataFrame, key: str = "user_id", flush_ms: int = FLUSH_MS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per emission: every OPEN snapshot and the CLOSED row.

    Each event expands to the ticks at which it is the newest event of its
    session, in blocks, so that no array grows with the delay. Columns: key, tick_ms, session_no, status, event_count,
    last_event_ms, plus ``k`` (tick number) and the columns in ``keep``.
    """
    first, last = F.col("k_first"), F.col("k_last")
    rng = assigned.where(first <= last).withColumn(
        "block", F.explode(F.sequence(floor_div(first, TICK_BLOCK), floor_div(last, TICK_BLOCK)))
    )
    start = F.col("block") * TICK_BLOCK
    return rng.select(
        key,
        "session_no",
        "a0",
        "k_close",
        "position",
        "session_last_ms",
        *keep,
        F.explode(F.sequence(F.greatest(first, start), F.least(last, start + TICK_BLOCK - 1))).alias("k"),
    ).select(
        key,
        (F.col("a0") + F.col("k") * flush_ms).alias("tick_ms"),
        "session_no",
        F.when(F.col("k") == F.col("k_close"), F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("status"),
        F.col("position").alias("event_count"),
        F.col("session_last_ms").alias("last_event_ms"),
        "k",
        *keep,
    )


def state_at(
    events: DataFrame, at_ms: int, order: Sequence[str], event: Column, gap_ms: int = GAP_MS, flush_ms: int = FLUSH_MS
) -> DataFrame:
    """What the running job remembers of each visitor just before ``at_ms``; ``events`` are all arrivals until then.

    One row per visitor: user_id; a0 and next_k, the tick phase and the next tick; session_no; and open,
    session_id, last_ts, count, first_arrival and events of the open session, in arrival order as ``event``
    writes them. Without an open session these are false, empty or 0.

    Only events of open sessions are gathered.
    """
    a = assign_ticks(events, order=order, gap_ms=gap_ms, flush_ms=flush_ms)
    last = tick_sessions(a, order=order, flush_ms=flush_ms).groupBy("user_id").agg(
        F.min("first_arrival_ms").alias("a0"), F.max_by(F.struct("*"), "session_no").alias("s")
    )
    last = last.select("user_id", "a0", "s.session_no", "s", (F.col("s.close_ms") >= at_ms).alias("open"))
    mine = a.join(last.where("open").select("user_id", "session_no"), ["user_id", "session_no"], "left_semi")
    item = F.struct("arrival_ms", *order, event.alias("event"))
    lists = mine.groupBy("user_id").agg(F.array_sort(F.collect_list(item))["event"].alias("events"))
    return last.join(lists, "user_id", "left").select(
        "user_id",
        "a0",
        ceil_div(F.lit(at_ms) - F.col("a0"), flush_ms).alias("next_k"),
        "session_no",
        "open",
        F.when(F.col("open"), F.col("s.session_id")).otherwise("").alias("session_id"),
        F.when(F.col("open"), F.col("s.last_event_ms")).otherwise(0).alias("last_ts"),
        F.when(F.col("open"), F.col("s.event_count")).otherwise(0).alias("count"),
        F.when(F.col("open"), F.col("s.first_arrival_ms")).otherwise(0).alias("first_arrival"),
        F.coalesce("events", F.array().cast("array<string>")).alias("events"),
    )
