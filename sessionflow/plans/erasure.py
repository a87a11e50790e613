"""Erase visitors from the archives of the event topic and the session feed.

A message belongs to the visitors that it names. One that names nobody, because it
is damaged, belongs to each requested visitor whose id stands in its bytes as
a whole word: no ASCII letter or digit directly before or after.

What a message belongs to depends on its key and body alone, so it is settled once for each
distinct pair, and copies follow by its digest. Damaged messages are not compared with every id:
an id and the messages that hold it share a whole run of letters and digits, and meet on it.

Defined results: null ids and the empty id are no requests; an id requested twice counts once; a requested
id without messages has a row of zeros; empty archives stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import run_dir
from sessionflow.functions.sizing import broadcast_if_small
from sessionflow.operators.decode import decode_events, named_visitor
from sessionflow.operators.feed import parse_feed
from sessionflow.sources import store
from sessionflow.sources.tables import read_messages, read_table

_LETTERS = "[0-9A-Za-z]"


def _bytes_as_text(c: Column) -> Column:
    """One character for each byte, so that damaged text can be searched."""
    return F.decode(F.coalesce(c, F.lit(b"")), "ISO-8859-1")


def _content() -> Column:
    """Digest of a message's key and body."""
    return F.sha2(F.concat(*[F.sha2(F.coalesce(c, F.lit(b"")), 256) for c in ("key", "value")]).cast("binary"), 256)


def _pieces(text: Column) -> Column:
    """Runs of ASCII letters and digits, and each single other byte."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s){_LETTERS}+|."), F.lit(0)))


def _holding(nameless: DataFrame, ids: DataFrame) -> DataFrame:
    """``content`` and ``user_id`` where a message (``content``, key, value) holds the id as a whole word."""
    pieces = ids.withColumn("id_text", _bytes_as_text(F.col("user_id").cast("binary"))).withColumn("piece", F.explode(_pieces(F.col("id_text"))))
    # The piece that fewest ids share; a run of letters rather than a sign.
    rank = F.struct(~F.col("piece").rlike(_LETTERS), "n", "piece")
    shared = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    chosen = pieces.join(shared, "piece").groupBy("user_id", "id_text").agg(F.min(rank)["piece"].alias("piece"))
    texts = nameless.select("content", _bytes_as_text(F.col("key")).alias("key_text"), _bytes_as_text(F.col("value")).alias("value_text"))
    asked = texts.withColumn("piece", F.explode(F.array_union(_pieces(F.col("key_text")), _pieces(F.col("value_text")))))
    quoted = F.concat(F.lit(r"\Q"), F.replace("id_text", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    word = F.concat(F.lit(f"(?<!{_LETTERS})"), quoted, F.lit(f"(?!{_LETTERS})"))
    met = asked.join(broadcast_if_small(chosen), "piece")
    return met.where(F.regexp_like("key_text", word) | F.regexp_like("value_text", word)).select("content", "user_id")


def _claims(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """``content`` and ``user_id`` of each distinct message and requested visitor that it belongs to.

    ``messages`` has content, names, and key and value where there are no names.
    """
    named = messages.select("content", F.explode("names").alias("user_id")).distinct().join(broadcast_if_small(ids), "user_id")
    nameless = messages.where(F.size("names") == 0).select("content", "key", "value").dropDuplicates(["content"])
    return named.select("content", "user_id").unionByName(_holding(nameless, ids))


def _with_names(rows: DataFrame, names: Column, *more: str) -> DataFrame:
    found = F.array_compact(F.array_distinct(F.coalesce(names, F.array().cast("array<string>"))))
    nameless = F.size("names") == 0
    return rows.select(_content().alias("content"), found.alias("names"), "key", "value", *more).withColumns(
        {c: F.when(nameless, F.col(c)) for c in ("key", "value")}
    )


def erase(events: DataFrame, feed: DataFrame, ids: DataFrame, out_dir: str) -> DataFrame:
    """Write both archives without the messages of ``ids`` (user_id), and report what was removed.

    The kept messages go to ``events`` and ``feed`` below ``out_dir``, all columns as they were. Returns per id:
    user_id, input_messages, feed_messages and feed_sessions.
    """
    ids = store.written(ids.select("user_id").where("user_id != ''").distinct(), f"{out_dir}/requested")
    parsed = parse_feed(named_visitor(feed))
    in_feed = F.when(F.col("readable"), F.col("events")["userId"]).otherwise(F.array("named"))
    parsed = parsed.withColumn("session_id", F.when(F.col("readable"), F.col("session_id")))
    topics = {"events": (events, _with_names(named_visitor(events), F.array("named"))), "feed": (feed, _with_names(parsed, in_feed, "session_id"))}
    removed = {}
    for name, (archive, messages) in topics.items():
        messages = store.written(messages, f"{out_dir}/names/{name}")
        claims = store.written(_claims(messages, ids), f"{out_dir}/claims/{name}")
        gone = broadcast_if_small(claims.select("content").distinct())
        keep = archive.withColumn("content", _content()).join(gone, "content", "left_anti")
        keep.select(*archive.columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        removed[name] = messages.drop("key", "value", "names").join(broadcast_if_small(claims), "content").groupBy("user_id")
    in_events = removed["events"].agg(F.count("*").alias("input_messages"))
    in_feed = removed["feed"].agg(F.count("*").alias("feed_messages"), F.count_distinct("session_id").alias("feed_sessions"))
    return ids.join(in_events, "user_id", "left").join(in_feed, "user_id", "left").fillna(0)


def erase_visitors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase from the trial topics every visitor whose id begins with a letter from a to f."""
    requested = decode_events(read_messages(spark, base_dir, "trial_events")).where(F.col("user_id").rlike("^[a-f]"))
    topics = [read_table(spark, base_dir, name) for name in ("trial_events", "trial_feed")]
    return erase(*topics, requested, out_dir or run_dir(spark, "erase_visitors"))
