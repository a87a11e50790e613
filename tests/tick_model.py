"""A plain tick-by-tick model of the running job's rule, used only by tests.

It walks each visitor's ticks one by one, so it is slow but obviously
faithful to the rule; the Spark operators must agree with it.
"""

from __future__ import annotations

from collections import defaultdict


def model_emissions(rows, gap_ms=1_800_000, flush_ms=60_000):
    """rows: iterable of (user, arrival_ms, seq, ts_ms).

    Returns (emissions, assignment): emissions are tuples
    (user, tick_ms, session_no, status, event_count, last_event_ms);
    assignment maps seq to (user, session_no).
    """
    by_user = defaultdict(list)
    for user, arrival, seq, ts in rows:
        by_user[user].append((arrival, seq, ts))
    out, assignment = [], {}
    for user, evs in by_user.items():
        evs.sort()
        a0 = evs[0][0]
        i, k, session_no = 0, 1, 0
        open_events = None
        while i < len(evs) or open_events is not None:
            tick = a0 + k * flush_ms
            while i < len(evs) and evs[i][0] < tick:
                if open_events is None:
                    session_no += 1
                    open_events = []
                open_events.append(evs[i])
                assignment[evs[i][1]] = (user, session_no)
                i += 1
            if open_events is not None:
                last = max(e[2] for e in open_events)
                status = "CLOSED" if tick - last >= gap_ms else "OPEN"
                out.append((user, tick, session_no, status, len(open_events), last))
                if status == "CLOSED":
                    open_events = None
                k += 1
            elif i < len(evs):
                k = max(k + 1, (evs[i][0] - a0) // flush_ms + 1)
            else:
                break
    return out, assignment
