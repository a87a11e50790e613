"""JSON wire forms of events and sessions, as Spark column expressions.

Field order is fixed: an event is ``{"timestamp", "userId", "eventType"}``
and a session ``{"events", "lastEventTimestamp", "status", "id"}``. Null
event types are written as ``null``; strings are JSON-escaped and non-ASCII
text is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.config import EVENT_TYPES

_KEEP_NULLS = {"ignoreNullFields": "false"}


def event_json(ts: Column, user_id: Column, event_type: Column) -> Column:
    """One event as compact JSON; a null timestamp is written as null."""
    return F.to_json(
        F.struct(ts.alias("timestamp"), user_id.alias("userId"), event_type.alias("eventType")), _KEEP_NULLS
    )


def event_message(ts: Column, user_id: Column, event_type: Column) -> Column:
    """An event message body; the timestamp field is left out when null."""
    with_ts = event_json(ts, user_id, event_type)
    without_ts = F.to_json(F.struct(user_id.alias("userId"), event_type.alias("eventType")), _KEEP_NULLS)
    return F.when(ts.isNull(), without_ts).otherwise(with_ts)


def ordered_json_array(items: Column) -> Column:
    """``items`` is an array of structs whose last field is ``json``.

    Sorts by the leading fields and joins the JSON texts into one array.
    """
    return F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(items), lambda x: x["json"]), ","), F.lit("]"))


def session_message(events_array: Column, last_event_ms: Column, status: Column, session_id: Column) -> Column:
    """A session message body from a ready JSON array of its events.

    Session ids are UUID-shaped, so they need no escaping.
    """
    return F.concat(
        F.lit('{"events":'),
        events_array,
        F.lit(',"lastEventTimestamp":'),
        last_event_ms.cast("string"),
        F.lit(',"status":"'),
        status,
        F.lit('","id":"'),
        session_id,
        F.lit('"}'),
    )


def _occurrences(text: Column, part: str) -> Column:
    left = F.octet_length(F.replace(text, F.lit(part)))
    return ((F.octet_length(text) - left) / len(part)).cast("int")


def session_fields(value: Column) -> dict[str, Column]:
    """What a message that ``session_message`` wrote says: session_id, user_id, status, event_count, click_count and last_event_ms.

    Only the first event and the fields after the events are parsed. Events are counted by their fixed text, which
    can't stand within a string, where quotes are escaped. So long messages are never held as parsed events.
    """
    first = F.concat(F.substring_index(value, ',"eventType":', 1), F.lit("}]}"))
    head = F.from_json(first, "events array<struct<userId: string>>")
    tail = F.concat(F.lit('{"lastEventTimestamp":'), F.substring_index(value, ',"lastEventTimestamp":', -1))
    last = F.from_json(tail, "lastEventTimestamp bigint, status string, id string")
    return {
        "session_id": last["id"],
        "user_id": head["events"][0]["userId"],
        "status": last["status"],
        "event_count": _occurrences(value, '{"timestamp":'),
        "click_count": _occurrences(value, f',"eventType":"{EVENT_TYPES[1]}"}}'),
        "last_event_ms": last["lastEventTimestamp"],
    }
