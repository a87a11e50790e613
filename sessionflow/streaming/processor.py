"""The sessionizer's per-visitor state machine, as a Structured Streaming processor.

State per visitor is a small header (tick phase, session number, open
session's id, greatest event time, event count, first arrival, registered
timer) and, when messages carry events, a list of the open session's event
JSON texts. Events are appended to the list; the list is read only when a
tick emits, and cleared when the session closes, so state stays bounded by
the open sessions.

Clock. In replay mode the clock is the arrival time: input rows carry an
``arrival_ts`` watermark (input must come in arrival order across
micro-batches), ticks due before a row's arrival are played when the row is
handled, and ticks after the last row are played by event-time timers as the
watermark passes them. A watermark at or beyond ``END_OF_INPUT_MS`` means the
input has ended: remaining sessions are ticked until they close. In live
mode the clock is the processing time of the micro-batch.

One visitor can hold a large share of a micro-batch, so its rows are sorted in
bounded memory (``ordering``) and handled one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from sessionflow.config import FLUSH_MS, GAP_MS
from sessionflow.streaming.ordering import in_order

# Watermark that marks the end of a replayed input (9999-12-31T23:59:59Z).
END_OF_INPUT_MS = 253_402_300_799_000

HEADER = StructType(
    [
        StructField("a0", LongType()),
        StructField("next_k", LongType()),
        StructField("session_no", IntegerType()),
        StructField("open", BooleanType()),
        StructField("session_id", StringType()),
        StructField("last_ts", LongType()),
        StructField("count", IntegerType()),
        StructField("first_arrival", LongType()),
        StructField("timer", LongType()),
    ]
)
EVENT = StructType([StructField("json", StringType())])

EMISSION = StructType(
    [
        StructField("user_id", StringType()),
        StructField("tick_ms", LongType()),
        StructField("session_no", IntegerType()),
        StructField("status", StringType()),
        StructField("event_count", IntegerType()),
        StructField("last_event_ms", LongType()),
        StructField("session_id", StringType()),
        StructField("first_arrival_ms", LongType()),
        StructField("events", StringType()),
    ]
)
EMISSION_COLUMNS = [f.name for f in EMISSION.fields]

# Size at which a frame of emissions is handed on, in characters, and what a row counts beside its events.
FRAME_CHARS = 8_000_000
FRAME_ROW = 200
# Events that are added to the state at once.
APPEND_EVENTS = 10_000


class TickSessionizer(StatefulProcessor):
    """Emits each visitor's open session at every tick, and once as CLOSED.

    Input columns: ``arrival_ms``, ``ts_ms`` (filled), ``event_json``,
    ``candidate_id`` (the id a session opened by this row gets) and the
    tie-break columns in ``order``. ``emit`` is ``"all"`` (every snapshot) or
    ``"closed"`` (only the final row); ``with_events`` keeps the event list
    and writes it as a JSON array into the ``events`` column.
    """

    def __init__(
        self,
        order: tuple[str, ...] = ("seq",),
        gap_ms: int = GAP_MS,
        flush_ms: int = FLUSH_MS,
        emit: str = "all",
        with_events: bool = True,
        live: bool = False,
    ):
        self.order = list(order)
        self.gap_ms = gap_ms
        self.flush_ms = flush_ms
        self.emit = emit
        self.with_events = with_events
        self.live = live

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.header = handle.getValueState("header", HEADER)
        self.events = handle.getListState("events", EVENT)

    # -- state helpers -------------------------------------------------------

    def _load(self):
        if self.header.exists():
            return dict(zip(HEADER.fieldNames(), self.header.get()))
        return None

    def _save(self, h) -> None:
        self.header.update(tuple(h[name] for name in HEADER.fieldNames()))

    def _tick_ms(self, h) -> int:
        return h["a0"] + h["next_k"] * self.flush_ms

    def _fire(self, user, h) -> Iterator[tuple]:
        """Play the tick ``next_k``: emit the open session, maybe close it."""
        t = self._tick_ms(h)
        closed = t - h["last_ts"] >= self.gap_ms
        if self.emit == "all" or closed:
            if self.with_events and self.text is None:
                self.text = "[" + ",".join(r[0] for r in self.events.get()) + "]"
            status = "CLOSED" if closed else "OPEN"
            yield (
                user, t, h["session_no"], status, h["count"], h["last_ts"], h["session_id"], h["first_arrival"], self.text
            )
        h["next_k"] += 1
        if closed:
            h.update(open=False, session_id=None, last_ts=None, count=0, first_arrival=None)
            self.events.clear()
            self.text = None

    def _play_until(self, user, h, limit_ms: int) -> Iterator[tuple]:
        """Play due ticks at or before ``limit_ms`` while a session is open."""
        while h["open"] and self._tick_ms(h) <= limit_ms:
            yield from self._fire(user, h)
        if not h["open"] and self._tick_ms(h) <= limit_ms:
            # No session: the phase continues without emissions.
            k = (limit_ms - h["a0"]) // self.flush_ms
            h["next_k"] = max(h["next_k"], k + 1)

    def _rearm(self, h) -> None:
        if h["timer"] is not None:
            self.handle.deleteTimer(h["timer"])
            h["timer"] = None
        if h["open"]:
            h["timer"] = self._tick_ms(h)
            self.handle.registerTimer(h["timer"])

    def _frames(self, rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        """Hand emissions on in frames of bounded size, since each carries its session's events."""
        frame, size = [], 0
        for row in rows:
            frame.append(row)
            size += FRAME_ROW + len(row[-1] or "")
            if size >= FRAME_CHARS:
                yield pd.DataFrame(frame, columns=EMISSION_COLUMNS)
                frame, size = [], 0
        if frame:
            yield pd.DataFrame(frame, columns=EMISSION_COLUMNS)

    # -- callbacks -------------------------------------------------------------

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Take over what a batch job computed of the visitor's past (``operators.tick.state_at``)."""
        for row in initialState.to_dict("records"):
            h = {name: row.get(name) for name in HEADER.fieldNames()}
            if not h["open"]:
                h.update(session_id=None, last_ts=None, first_arrival=None)
            elif self.with_events:
                self.events.put([(e,) for e in row["events"]])
            self._rearm(h)
            self._save(h)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return iter(())
        now = timerValues.getCurrentProcessingTimeInMs() if self.live else None
        place = 1 + len(self.order)
        return self._frames(self._take(key[0], in_order(self._rows(rows, now), lambda r: r[:place])))

    def _rows(self, frames: Iterator[pd.DataFrame], now: int | None) -> Iterator[tuple]:
        """Rows as arrival, the tie-break columns, event time, event and candidate id."""
        for frame in frames:
            if now is not None:
                frame = frame.assign(arrival_ms=now)
            yield from frame[["arrival_ms", *self.order, "ts_ms", "event_json", "candidate_id"]].itertuples(index=False, name=None)

    def _take(self, user, events: Iterator[tuple]) -> Iterator[tuple]:
        """Add events in arrival order, playing the ticks that are due before each."""
        h = self._load()
        self.text = None
        new_events: list = []
        for arrival, *_, ts, event, candidate_id in events:
            arrival, ts = int(arrival), int(ts)
            if h is None:
                h = {**dict.fromkeys(HEADER.fieldNames()), "a0": arrival, "next_k": 1, "session_no": 0, "open": False, "count": 0}
            if new_events and (self._tick_ms(h) <= arrival or len(new_events) >= APPEND_EVENTS):
                self.events.appendList(new_events)
                new_events = []
            yield from self._play_until(user, h, arrival)
            if h["open"]:
                h["last_ts"] = max(h["last_ts"], ts)
            else:
                h.update(open=True, session_id=candidate_id, last_ts=ts, count=0, first_arrival=arrival)
                h["session_no"] += 1
            h["count"] += 1
            if self.with_events:
                new_events.append((event,))
                self.text = None
        if new_events:
            self.events.appendList(new_events)
        self._rearm(h)
        self._save(h)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.live:
            now = timerValues.getCurrentProcessingTimeInMs()
        else:
            now = timerValues.getCurrentWatermarkInMs()
        return self._frames(self._expire(key[0], now))

    def _expire(self, user, now: int) -> Iterator[tuple]:
        """Play the ticks due by ``now``, or all that are left once the input has ended."""
        h = self._load()
        if h is None:
            return
        self.text = None
        h["timer"] = None
        if not self.live and now >= END_OF_INPUT_MS:
            while h["open"]:
                yield from self._fire(user, h)
        else:
            yield from self._play_until(user, h, now)
        self._rearm(h)
        self._save(h)

    def close(self) -> None:
        pass
