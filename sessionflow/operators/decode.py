"""Decode and validate raw click messages.

A message body should be one JSON object with the fields ``timestamp``,
``userId`` and ``eventType`` (``key`` is tolerated and ignored). Every message
gets one outcome:

* ``accepted`` - decoded into a typed event;
* ``skipped``  - the body is exactly the text ``null``;
* ``rejected`` - with the first reason that applies, in this order:
  ``malformed``, ``unknown_field``, ``missing_key``, ``unknown_type``.

Decoding follows the event codec's coercions: a numeric ``timestamp`` is
truncated toward zero, a string holding an integer is read as that integer,
a null timestamp is 0 and an absent one is the arrival time; a numeric
``userId`` keeps its literal text; ``eventType`` 0 and 1 are the enum
ordinals.

Everything runs as built-in column expressions (JSON is parsed once into a
VARIANT), so the classifier stays inside whole-stage code generation and
needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.config import EVENT_FIELDS, EVENT_TYPES
from sessionflow.functions.plan import computed_once

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
MISSING_KEY = "missing_key"
UNKNOWN_TYPE = "unknown_type"

# Variant type names of JSON numbers without a fraction.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# JSON white space around the object is allowed; nothing else is. The parser ignores what follows
# the first value, so a body is read as the first element of an array that must end with this mark.
_OBJECT_TEXT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
_END = "<end of body>"
# A number's own text; quotes inside a string are escaped and do not match. Nested objects may hold such a field too.
_NUMERIC_ID = r'"userId"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'


def _field_type(v: Column, field: str) -> Column:
    """Variant type of one top-level field: null when absent, VOID for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_numeric(t: Column) -> Column:
    return t.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _sure(c: Column) -> Column:
    """A predicate that is false, not null, when its inputs are null."""
    return F.coalesce(c, F.lit(False))


def _number_text(body: Column) -> Column:
    """The text of the top-level numeric ``userId`` as written.

    Parsers return integers as written but rewrite fractions and exponents, so those
    are looked up in the body: the text whose value is the parsed one.
    """
    parsed = F.from_json(body, "userId string")["userId"]
    same = F.filter(
        F.regexp_extract_all(body, F.lit(_NUMERIC_ID), F.lit(1)),
        lambda c: c.try_cast("double") == parsed.try_cast("double"),
    )
    return F.when(parsed.rlike("^-?[1-9][0-9]*$"), parsed).otherwise(F.get(same, F.lit(0)))


def _parsed(messages: DataFrame) -> DataFrame:
    """Add ``_v``: the body as a variant if it is one JSON object, else null."""
    text = F.col("value").cast("string")
    framed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    parsed = messages.withColumn(
        "_body", F.when(F.is_valid_utf8(text) & text.rlike(_OBJECT_TEXT), F.try_parse_json(framed))
    )
    whole = F.try_variant_get("_body", "$[1]", "string") == _END
    return parsed.withColumn("_v", F.when(whole, F.try_variant_get("_body", "$[0]", "variant"))).drop("_body")


def named_visitor(messages: DataFrame) -> DataFrame:
    """Add ``named``: the ``userId`` of a body that is one JSON object, whatever else is wrong with it.

    A number counts by its literal text; other values that are not text name nobody.
    """
    fields = _parsed(messages).withColumn("_uidv", F.try_variant_get("_v", "$.userId", "variant")).drop("_v")
    kind = F.schema_of_variant("_uidv")
    named = F.when(_is_numeric(kind), _number_text(F.col("value").cast("string"))).when(
        kind == "STRING", F.try_variant_get("_uidv", "$", "string")
    )
    return computed_once(fields.withColumn("named", named).drop("_uidv"), "named")


def classify_messages(messages: DataFrame, any_field: bool = False) -> DataFrame:
    """Add the outcome, reason and decoded event columns to a message table.

    Needs ``value`` (binary) and ``arrival_ms``. Adds ``outcome``, ``reason``,
    ``ts_ms``, ``user_id``, ``event_type`` and ``ts_numeric`` (the body had a
    numeric or integer-string timestamp). Decoded columns are null unless the
    message is accepted. With ``any_field`` fields that are not part of an event are
    ignored instead of rejected.

    The body is parsed once, and each field's variant and type are
    projected once, in separate projections: the optimizer keeps costly
    expressions that are used many times from being inlined again. The new
    columns leave through a generator, since filters on them would otherwise
    move below these projections and parse every body again.
    """
    text, parsed = F.col("value").cast("string"), _parsed(messages)
    v = F.col("_v")
    fields = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_top"),
        F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")).alias("_keys"),
        F.try_variant_get(v, "$.timestamp", "variant").alias("_tsv"),
        F.try_variant_get(v, "$.userId", "variant").alias("_uidv"),
        F.try_variant_get(v, "$.eventType", "variant").alias("_etv"),
    ).drop("_v")
    typed = fields.select(
        "*",
        F.schema_of_variant(F.col("_tsv")).alias("_ts_t"),
        F.schema_of_variant(F.col("_uidv")).alias("_uid_t"),
        F.schema_of_variant(F.col("_etv")).alias("_et_t"),
    )
    ts_t, uid_t, et_t = F.col("_ts_t"), F.col("_uid_t"), F.col("_et_t")
    tsv, etv = F.col("_tsv"), F.col("_etv")

    ts_str = F.try_variant_get(tsv, "$", "string")
    ts_int_text = (ts_t == "STRING") & ts_str.rlike(r"^-?[0-9]+$")
    ts_value = (
        F.when(ts_t.isNull(), F.col("arrival_ms"))
        .when(ts_t == "VOID", F.lit(0).cast("long"))
        .when(ts_t.isin(*_INTEGRAL), F.try_variant_get(tsv, "$", "long"))
        .when(ts_t.isin("FLOAT", "DOUBLE"), F.try_variant_get(tsv, "$", "double").try_cast("long"))
        .when(_is_numeric(ts_t), F.try_variant_get(tsv, "$", "decimal(38,18)").try_cast("long"))
        .when(ts_int_text, ts_str.try_cast("long"))
    )
    values = typed.select(
        "*",
        ts_value.alias("_ts_value"),
        _sure(ts_int_text).alias("_ts_int_text"),
        F.coalesce(
            F.when(_is_numeric(uid_t), _number_text(text)),
            F.try_variant_get(F.col("_uidv"), "$", "string"),
        ).alias("_uid_value"),
        F.try_variant_get(etv, "$", "string").alias("_et_str"),
        F.try_variant_get(etv, "$", "long").alias("_et_num"),
    )
    et_str, et_num = F.col("_et_str"), F.col("_et_num")
    et_value = (
        F.when(et_t.isNull() | (et_t == "VOID"), F.lit(None).cast("string"))
        .when((et_t == "STRING") & et_str.isin(*EVENT_TYPES), et_str)
        .when(et_t.isin(*_INTEGRAL) & (et_num == 0), F.lit(EVENT_TYPES[0]))
        .when(et_t.isin(*_INTEGRAL) & (et_num == 1), F.lit(EVENT_TYPES[1]))
    )
    ts_ok = _sure(
        ts_t.isNull() | (ts_t == "VOID") | (F.col("_ts_value").isNotNull() & (_is_numeric(ts_t) | F.col("_ts_int_text")))
    )
    uid_ok = _sure(uid_t.isNull() | (uid_t == "VOID") | (uid_t == "STRING") | _is_numeric(uid_t))
    et_ok = _sure(et_t.isNull() | (et_t == "VOID") | et_value.isNotNull())
    is_object = _sure(F.col("_top").startswith("OBJECT<"))
    unknown_field = F.lit(False) if any_field else _sure(F.exists(F.col("_keys"), lambda k: ~k.isin(*EVENT_FIELDS)))
    missing_key = _sure(uid_t.isNull() | (uid_t == "VOID"))
    skipped = _sure(F.col("value") == F.lit(bytearray(b"null")))
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(~is_object | ~ts_ok | ~uid_ok, F.lit(MALFORMED))
        .when(unknown_field, F.lit(UNKNOWN_FIELD))
        .when(missing_key, F.lit(MISSING_KEY))
        .when(~et_ok, F.lit(UNKNOWN_TYPE))
    )
    outcome = (
        F.when(skipped, F.lit(SKIPPED))
        .when(reason.isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    accepted = outcome == ACCEPTED
    classified = values.select(
        *messages.columns,
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(accepted, F.col("_ts_value")).alias("ts_ms"),
        F.when(accepted, F.col("_uid_value")).alias("user_id"),
        F.when(accepted, et_value).alias("event_type"),
        (accepted & _sure(ts_t.isNotNull() & (ts_t != "VOID"))).alias("ts_numeric"),
    )
    return computed_once(classified, "outcome", "reason", "ts_ms", "user_id", "event_type", "ts_numeric")


EVENT_COLUMNS = ["partition", "offset", "arrival_ms", "ts_ms", "user_id", "event_type"]


def decode_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed events, one row per message (repeats kept)."""
    return (
        classify_messages(messages)
        .filter(F.col("outcome") == ACCEPTED)
        .select(*EVENT_COLUMNS)
    )


def validate_events(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """One row per message: partition, offset, outcome and reason.

    With ``on_error="fail"`` the returned frame raises at the first rejected
    message when it is evaluated, instead of returning rows.
    """
    out = classify_messages(messages)
    if on_error == "fail":
        out = out.withColumn(
            "outcome",
            F.when(
                F.col("outcome") == REJECTED,
                F.raise_error(
                    F.concat(
                        F.lit("rejected message at partition "),
                        F.col("partition").cast("string"),
                        F.lit(" offset "),
                        F.col("offset").cast("string"),
                        F.lit(": "),
                        F.col("reason"),
                    )
                ),
            ).otherwise(F.col("outcome")),
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return out.select("partition", "offset", "outcome", "reason")


def storable(classified: DataFrame) -> DataFrame:
    """Classified messages as jobs store them, so that a topic is decoded only once.

    Holds the events, the outcomes and the bytes of rejected messages; the other bytes are left out.
    """
    rejected = F.col("outcome") == REJECTED
    return classified.select(
        *EVENT_COLUMNS, "outcome", "reason", *[F.when(rejected, F.col(c)).alias(c) for c in ("key", "value")]
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected messages with their bytes and reason, for a quarantine table."""
    return classified.filter(F.col("outcome") == REJECTED).select(
        "partition", "offset", "arrival_ms", "key", "value", "reason"
    )
