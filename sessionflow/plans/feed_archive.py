"""An archive of the session feed that holds each event of a session once.

A snapshot repeats all earlier events of its session. The archive keeps a session's events in one table and of each message
only how many of them it held, with its other fields. A message goes in whole if writing its fields anew does not give its
exact bytes, or if its events differ from the session's stored ones. So the archive grows with events and messages,
not with their product, and every message can be given back.

Layout below the archive's folder, by date: ``events``, ``whole`` and ``messages``, which is written last and completes a date;
``heads`` tells how far each session has come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.config import run_dir
from sessionflow.functions.plan import computed_once
from sessionflow.functions.sizing import broadcast_if_small
from sessionflow.functions.timeunits import DAY_MS, floor_div
from sessionflow.functions.wire import event_json, session_message
from sessionflow.operators import feed
from sessionflow.sources import store
from sessionflow.sources.revisions import KeyedTable
from sessionflow.sources.tables import MESSAGE_SCHEMA, read_table

_PLACE = ["partition", "offset", "emitted_ms", "key"]
_EVENTS = "session_id STRING, position INT, json STRING, mark_a BIGINT, mark_b BIGINT, day INT"
_MESSAGES = "partition INT, offset BIGINT, emitted_ms BIGINT, key BINARY, session_id STRING, status STRING, last_event_ms BIGINT, event_count INT, day INT"
_WHOLE = "partition INT, offset BIGINT, emitted_ms BIGINT, key BINARY, value BINARY, day INT"
_MARKS = ["mark_a", "mark_b"]


def _event_marks(json: Column, position: Column) -> list[Column]:
    """Two hashes of an event at its place. Combined over the first n events they identify these, in order."""
    return [F.xxhash64(position, json, F.lit(i)) for i in range(len(_MARKS))]


def _marks(items: Column) -> list[Column]:
    """The combined hashes of a whole event list."""
    return [
        F.aggregate(F.transform(items, lambda json, i: _event_marks(json, i + 1)[n]), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
        for n in range(len(_MARKS))
    ]


def _parsed(messages: DataFrame) -> DataFrame:
    """Feed messages with the JSON of their events, the marks of all of them, and whether their fields give their exact bytes."""
    m = feed.parse_feed(messages)
    texts = F.transform("events", lambda e: event_json(e["timestamp"], e["userId"], e["eventType"]))
    m = computed_once(m.withColumn("items", F.when(F.col("readable"), texts)), "items")
    again = session_message(
        F.concat(F.lit("["), F.array_join("items", ","), F.lit("]")), F.col("last_event_ms"), F.col("status"), F.col("session_id")
    )
    regular = F.coalesce(again.cast("binary") == F.col("value"), F.lit(False))
    m = m.select(*_PLACE, "value", "session_id", "status", "last_event_ms", "event_count", "items", regular.alias("regular"), *[c.alias(n) for c, n in zip(_marks(F.col("items")), _MARKS)])
    return computed_once(m, "regular", *_MARKS)


class FeedArchive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = "session_id STRING, stored INT, head_a BIGINT, head_b BIGINT, since INT"
        self.heads = KeyedTable(spark, f"{path}/heads", schema, key="session_id")

    def _table(self, name: str, schema: str) -> DataFrame:
        folders = store.committed(self.spark, f"{self.path}/{name}/day=*")
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}").parquet(*folders)

    def _new_events(self, parsed: DataFrame, heads: DataFrame) -> DataFrame:
        """Events by which the day's longest snapshots extend what is stored. Those that contradict it add nothing."""
        begins = [a == b for a, b in zip(_marks(F.slice("items", 1, F.coalesce("stored", F.lit(0)))), (F.col("head_a"), F.col("head_b")))]
        further = parsed.where("regular").join(broadcast_if_small(heads), "session_id", "left").where(
            (F.col("event_count") > F.coalesce("stored", F.lit(0))) & (F.col("stored").isNull() | begins[0] & begins[1])
        )
        longest = further.groupBy("session_id", "stored", "since").agg(F.max_by("items", F.struct("event_count", *_MARKS)).alias("items"))
        e = longest.select("session_id", "stored", "since", F.posexplode("items").alias("position", "json"))
        e = e.withColumn("position", F.col("position") + 1)
        e = e.withColumns(dict(zip(["own_a", "own_b"], _event_marks(F.col("json"), F.col("position")))))
        so_far = Window.partitionBy("session_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
        e = e.withColumns({"mark_a": F.bit_xor("own_a").over(so_far), "mark_b": F.bit_xor("own_b").over(so_far)})
        return e.where(F.col("position") > F.coalesce("stored", F.lit(0)))

    def _extending(self, regular: DataFrame, heads: DataFrame) -> DataFrame:
        """Places of the messages by which stored sessions may grow: the longest of a new session, each different longer one of a known session."""
        further = regular.join(broadcast_if_small(heads), "session_id", "left").where(F.col("event_count") > F.coalesce("stored", F.lit(0)))
        size = F.struct("event_count", *_MARKS)
        apart = F.when(F.col("stored").isNotNull(), size).alias("apart")
        return further.groupBy("session_id", apart).agg(F.max_by(F.struct("partition", "offset"), size).alias("p")).select("p.*")

    def add(self, messages: DataFrame, day: int) -> None:
        """Archive the messages of one day, a number of days since 1970. A day that is complete stays as it is."""
        own = f"day={day}"
        if store.committed(self.spark, f"{self.path}/messages/{own}"):
            return
        parsed = _parsed(messages)
        light = store.written(
            parsed.select(*_PLACE, "regular", F.when(~F.col("regular"), F.col("value")).alias("value"), *[F.when(F.col("regular"), F.col(c)).alias(c) for c in ("session_id", "status", "last_event_ms", "event_count", *_MARKS)]),
            f"{self.path}/parsed/{own}",
        )
        regular = light.where("regular").drop("regular", "value")
        heads = self.heads.rows(regular.select("session_id").distinct(), before=str(day))
        heads = store.written(heads, f"{self.path}/known_heads/{own}")
        # Only messages that may add events are parsed again, for their event lists.
        extending = broadcast_if_small(store.written(self._extending(regular, heads), f"{self.path}/extending/{own}"))
        longer = _parsed(messages.join(extending, ["partition", "offset"], "left_semi"))
        new = store.written(self._new_events(longer, heads), f"{self.path}/new_events/{own}")
        new.select("session_id", "position", "json", *_MARKS).write.mode("overwrite").parquet(f"{self.path}/events/{own}")
        if not self.heads.has_run(str(day)):
            last = new.groupBy("session_id").agg(F.max_by(F.struct("position", *_MARKS), "position").alias("l"), F.first("since").alias("since"))
            self.heads.revise(last.select(
                "session_id", F.col("l.position").alias("stored"), F.col("l.mark_a").alias("head_a"), F.col("l.mark_b").alias("head_b"),
                F.coalesce("since", F.lit(day)).alias("since"),
            ), str(day))

        # Only days since the oldest of today's sessions began are read.
        since = heads.agg(F.min("since")).first()[0]
        known = self._table("events", _EVENTS).where(F.col("day").between(day if since is None else since, day))
        known = known.select("session_id", F.col("position").alias("event_count"), *_MARKS)
        keys = ["session_id", "event_count", *_MARKS]
        apart = regular.where("event_count > 0").join(known, keys, "left_anti").select("partition", "offset")
        apart = broadcast_if_small(store.written(apart, f"{self.path}/apart/{own}"))
        whole = light.where(~F.col("regular")).select(*_PLACE, "value").unionByName(
            messages.withColumn("emitted_ms", F.unix_millis("timestamp")).join(apart, ["partition", "offset"], "left_semi").select(*_PLACE, "value")
        )
        whole.write.mode("overwrite").parquet(f"{self.path}/whole/{own}")
        regular.join(apart, ["partition", "offset"], "left_anti").drop(*_MARKS).write.mode("overwrite").parquet(f"{self.path}/messages/{own}")

    def messages(self) -> DataFrame:
        """All archived messages: partition, offset, emitted_ms, key and value."""
        events = self._table("events", _EVENTS)
        lists = events.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("position", "json")))["json"].alias("items"))
        held = self._table("messages", _MESSAGES).join(lists, "session_id", "left")
        items = F.slice(F.coalesce("items", F.array().cast("array<string>")), 1, F.col("event_count"))
        value = session_message(
            F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")), F.col("last_event_ms"), F.col("status"), F.col("session_id")
        )
        return held.select(*_PLACE, value.cast("binary").alias("value")).unionByName(self._table("whole", _WHOLE).select(*_PLACE, "value"))


def archive_session_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the feed one UTC date at a time, and give back all messages from the archive alone."""
    run = run_dir(spark, "archive_session_feed")
    archive = FeedArchive(spark, f"{out_dir or run}/archive")
    # A topic's files may each hold all dates, so it is cut by date once and each date then reads only its own messages.
    topic = read_table(spark, base_dir, "session_feed")
    topic.withColumn("day", floor_div(F.unix_millis("timestamp"), DAY_MS).cast("int")).write.partitionBy("day").parquet(f"{run}/topic")
    days = spark.read.schema("day INT").parquet(f"{run}/topic").distinct().collect()
    for day in sorted(r.day for r in days):
        archive.add(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/topic/day={day}"), day)
    return archive.messages()
