"""A stored table of gap sessions that takes new events run by run.

Late events join, extend or bridge stored sessions. More events never split one, so stored sessions
and the new events' buckets together are enough to find a visitor's new sessions: no past event is read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import GAP_MS, run_dir
from sessionflow.functions.timeunits import DAY_MS
from sessionflow.operators import decode, gap
from sessionflow.plans.jobs import days
from sessionflow.plans.messages import decoded_once
from sessionflow.sources import store
from sessionflow.sources.revisions import SHARDS, KeyedTable
from sessionflow.sources.tables import read_table

SESSION_COLUMNS = ["user_id", "session_no", "start_ms", "last_event_ms", "event_count", "click_count", "session_id"]
_TYPES = "user_id STRING, session_no INT, start_ms BIGINT, last_event_ms BIGINT, event_count BIGINT, click_count BIGINT"


class GapSessionTable:
    """Gap sessions stored at ``path``.

    ``order`` names the columns that break ties between equal event times, with their types.
    ``marks`` names further counts of events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Mapping[str, str],
        marks: tuple[str, ...] = (),
        gap_ms: int = GAP_MS,
        shards: int = SHARDS,
    ):
        first = ", ".join(f"{name}: {kind}" for name, kind in {"ts": "BIGINT", **order}.items())
        counts = "".join(f", {m} BIGINT" for m in marks)
        schema = f"{_TYPES}{counts}, session_id STRING, first STRUCT<{first}>"
        self.order, self.marks, self.gap_ms = tuple(order), marks, gap_ms
        self.table = KeyedTable(spark, path, schema, shards=shards)

    def add(self, events: DataFrame, run: str, marked: tuple[str, ...] = ()) -> None:
        """Fold the events of one run into the sessions; ``marked`` names the counts in which they appear.

        Rewrites only visitors with events in the run. A run that is already in the table changes nothing.
        """
        if self.table.has_run(run):
            return
        new = gap.bucket_partials(events, self.gap_ms, order=self.order).drop("bucket")
        new = new.withColumns({m: F.col("n") if m in marked else F.lit(0).cast("long") for m in self.marks})
        new = store.written(new, f"{self.table.path}_runs/{run}")
        known = gap.as_buckets(self.table.rows(new.select("user_id").distinct()))
        numbered = gap.number_buckets(known.unionByName(new), self.gap_ms)
        sessions = gap.sessions_from_buckets(numbered, also=self.marks)
        self.table.revise(sessions.withColumn("session_id", gap.session_id(order=self.order)), run)

    def sessions(self) -> DataFrame:
        return self.table.rows().select(*SESSION_COLUMNS[:-1], *self.marks, SESSION_COLUMNS[-1])


ARCHIVE_ORDER = {"seq": "BIGINT"}
TOPIC_ORDER = {"partition": "INT", "offset": "BIGINT"}


def incremental_gap_sessions(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the gap-session table one arrival date at a time, in date order."""
    table = GapSessionTable(spark, f"{store_dir or run_dir(spark, 'incremental_gap_sessions')}/sessions", ARCHIVE_ORDER)
    ev = gap.with_event_time(read_table(spark, base_dir, "visitor_events"))
    for start, end in days(ev, F.col("arrival_ms")):
        table.add(ev.where((F.col("arrival_ms") >= start) & (F.col("arrival_ms") < end)), str(start // DAY_MS))
    return table.sessions()


# Recovering quarantined messages ------------------------------------------------------

RECOVERED = "recovered_events"


class Quarantine:
    """Rejected messages below ``path``; those that only an unknown field may have spoilt lie apart and can leave."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.final, self.held = spark, f"{path}/other_reasons", f"{path}/unknown_field"

    def fill(self, classified: DataFrame) -> None:
        """Store the rejected messages of a decoded topic."""
        rejected, spoilt = decode.quarantine_rows(classified), F.col("reason") == decode.UNKNOWN_FIELD
        rejected.where(~spoilt).write.mode("overwrite").parquet(self.final)
        rejected.where(spoilt).write.mode("overwrite").parquet(f"{self.held}/version=00000")

    def spoilt(self) -> DataFrame:
        """Messages still held for an unknown field."""
        return self.spark.read.parquet(store.committed(self.spark, f"{self.held}/version=*")[-1])

    def keep(self, rows: DataFrame) -> None:
        """Let ``rows`` be all that is held for an unknown field."""
        number = int(store.committed(self.spark, f"{self.held}/version=*")[-1][-5:]) + 1
        rows.write.mode("overwrite").parquet(f"{self.held}/version={number:05d}")


def recover_quarantined(quarantine: Quarantine, table: GapSessionTable) -> int:
    """Merge messages that are right but for an unknown field into the sessions; returns their number.

    The run is named for the messages it recovers. If it is stopped after the merge, the next run
    finds the merge done and only takes the messages out of the quarantine.
    """
    held = quarantine.spoilt()
    again = decode.classify_messages(held.drop("reason"), any_field=True)
    rows = store.written(
        again.withColumn("reason", F.lit(decode.UNKNOWN_FIELD)), f"{quarantine.held}_decoded/{run_name(held)}"
    )
    good = F.col("outcome") == decode.ACCEPTED
    recovered = rows.where(good).select(*decode.EVENT_COLUMNS)
    if count := recovered.count():
        table.add(recovered, f"recover-{run_name(recovered)}", marked=(RECOVERED,))
        quarantine.keep(rows.where(~good).select(*held.columns))
    return count


def run_name(messages: DataFrame) -> str:
    """A name that depends on which messages there are, not on their order."""
    place = F.xxhash64("partition", "offset").cast("decimal(38,0)")
    n, total = messages.agg(F.count("*"), F.coalesce(F.sum(place), F.lit(0))).first()
    return f"{n}-{total}"


def reprocess_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of the raw topic after messages with a new producer field were recovered from the quarantine.

    Builds the session table from accepted messages and quarantines the others, unless ``out_dir`` holds
    them already; then accepts what only an unknown field had spoilt. ``recovered_events`` counts
    a session's events from there.
    """
    out = out_dir or run_dir(spark, "reprocess_quarantine")
    table = GapSessionTable(spark, f"{out}/sessions", TOPIC_ORDER, (RECOVERED,))
    quarantine = Quarantine(spark, f"{out}/quarantine")
    if not table.table.has_run("topic"):
        rows = decoded_once(spark, base_dir, out)
        quarantine.fill(rows)
        table.add(rows.where(F.col("outcome") == decode.ACCEPTED).select(*decode.EVENT_COLUMNS), "topic")
    recover_quarantined(quarantine, table)
    return table.sessions()
