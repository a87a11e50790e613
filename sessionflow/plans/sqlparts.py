"""Shared pieces of the DuckDB reference SQL that tests compare queries with.

Each reference query is an independent, row-by-row statement of what a
query returns, written with plain window functions over the same tables.
"""

from __future__ import annotations


def duck_stable_id(*parts: str) -> str:
    """DuckDB expression equal to ``functions.ids.stable_id`` over the parts."""
    pieces = " || ',' || ".join(
        f"CAST(length(coalesce(CAST({p} AS VARCHAR), '')) AS VARCHAR) || ':' || coalesce(CAST({p} AS VARCHAR), '')"
        for p in parts
    )
    h = f"sha256({pieces})"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


def duck_ms(col: str) -> str:
    """Whole epoch milliseconds of a DuckDB timestamp (truncating, like Spark)."""
    return f"(epoch_us({col}) // 1000)"


def duck_date(ms: str) -> str:
    return f"CAST(to_timestamp(({ms}) // 1000) AT TIME ZONE 'UTC' AS DATE)"


# Gap sessions over visitor_events with a null event time replaced by arrival.
def duck_gap_sessions_cte(gap_ms: int = 1_800_000, source: str = "visitor_events") -> str:
    return f"""
ev AS (
  SELECT seq, user_id, coalesce(ts_ms, arrival_ms) AS ts_ms, arrival_ms, event_type FROM {source}
),
ev_new AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w >= {gap_ms} THEN 1 ELSE 0 END AS is_new
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
),
ev_sess AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY ts_ms, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM ev_new
),
sessions AS (
  SELECT user_id, session_no, min(ts_ms) AS start_ms, max(ts_ms) AS last_event_ms,
         count(*) AS event_count,
         count(*) FILTER (WHERE event_type = 'BUTTON_CLICK') AS click_count,
         min(struct_pack(t := ts_ms, s := seq)) AS first_ev
  FROM ev_sess GROUP BY user_id, session_no
)"""


def duck_classify_cte(source: str = "raw_events") -> str:
    """DuckDB statement of message classification and decoding (``cls``)."""
    return f"""
m AS (
  SELECT *, {duck_ms('"timestamp"')} AS arrival_ms, try(decode(value)) AS txt FROM {source}
),
o AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND regexp_matches(txt, '^[ \\t\\r\\n]*\\{{.*\\}}[ \\t\\r\\n]*$', 's')
                      AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM m
),
t AS (
  SELECT *, json_type(obj, '$.timestamp') AS ts_t, json_type(obj, '$.userId') AS uid_t,
         json_type(obj, '$.eventType') AS et_t,
         json_extract_string(obj, '$.timestamp') AS ts_s, json_extract_string(obj, '$.eventType') AS et_s,
         json_keys(obj) AS ks
  FROM o
),
v AS (
  SELECT *,
    CASE WHEN ts_t IS NULL THEN arrival_ms WHEN ts_t = 'NULL' THEN 0
         WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_s AS BIGINT)
         WHEN ts_t = 'DOUBLE' THEN TRY_CAST(trunc(CAST(ts_s AS DOUBLE)) AS BIGINT)
         WHEN ts_t = 'VARCHAR' AND regexp_matches(ts_s, '^-?[0-9]+$') THEN TRY_CAST(ts_s AS BIGINT) END AS ts_v,
    CASE WHEN et_t IS NULL OR et_t = 'NULL' THEN NULL
         WHEN et_t = 'VARCHAR' AND et_s IN ('PAGE_VIEW', 'BUTTON_CLICK') THEN et_s
         WHEN et_t IN ('BIGINT', 'UBIGINT') AND et_s = '0' THEN 'PAGE_VIEW'
         WHEN et_t IN ('BIGINT', 'UBIGINT') AND et_s = '1' THEN 'BUTTON_CLICK' END AS et_v
  FROM t
),
r AS (
  SELECT *,
    CASE WHEN value = CAST('null' AS BLOB) THEN NULL
         WHEN obj IS NULL THEN 'malformed'
         WHEN NOT (ts_t IS NULL OR ts_t = 'NULL' OR (ts_v IS NOT NULL AND ts_t <> 'VARCHAR')
                   OR (ts_t = 'VARCHAR' AND ts_v IS NOT NULL)) THEN 'malformed'
         WHEN NOT (uid_t IS NULL OR uid_t IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'malformed'
         WHEN len(list_filter(ks, lambda k: k NOT IN ('timestamp', 'userId', 'eventType', 'key'))) > 0 THEN 'unknown_field'
         WHEN uid_t IS NULL OR uid_t = 'NULL' THEN 'missing_key'
         WHEN NOT (et_t IS NULL OR et_t = 'NULL' OR et_v IS NOT NULL) THEN 'unknown_type' END AS reason
  FROM v
),
cls AS (
  SELECT *, CASE WHEN value = CAST('null' AS BLOB) THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected'
                 ELSE 'accepted' END AS outcome,
         ts_t IS NOT NULL AND ts_t <> 'NULL' AS ts_numeric
  FROM r
),
dec AS (
  SELECT partition, "offset", arrival_ms, ts_v AS ts_ms, json_extract_string(obj, '$.userId') AS user_id,
         et_v AS event_type, ts_numeric
  FROM cls WHERE outcome = 'accepted'
)"""


def duck_feed_cte(source: str = "session_feed") -> str:
    """DuckDB statement of feed decoding (``fd``: every message, ``snap``: readable ones)."""
    ev_type = """'[{"timestamp":"BIGINT","userId":"VARCHAR","eventType":"VARCHAR"}]'"""
    return f"""
fm AS (
  SELECT partition, "offset", {duck_ms('"timestamp"')} AS emitted_ms, value, try(decode(value)) AS txt
  FROM {source}
),
fj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                  AND json_type(txt, '$.events') = 'ARRAY'
                  AND json_type(txt, '$.lastEventTimestamp') IN ('BIGINT', 'UBIGINT')
                  AND json_type(txt, '$.status') = 'VARCHAR' AND json_type(txt, '$.id') = 'VARCHAR'
             THEN txt END AS j
  FROM fm
),
fd AS (
  SELECT partition, "offset", emitted_ms, value, j IS NOT NULL AS readable,
         json_extract_string(j, '$.id') AS session_id, json_extract_string(j, '$.status') AS status,
         CAST(json_extract_string(j, '$.lastEventTimestamp') AS BIGINT) AS last_event_ms,
         from_json(json_extract(j, '$.events'), {ev_type}) AS events
  FROM fj
),
snap AS (
  SELECT partition, "offset", emitted_ms, value, session_id, status, last_event_ms, events,
         CAST(len(events) AS INTEGER) AS event_count, events[1].userId AS user_id,
         events[1].timestamp AS first_event_ms,
         CAST(len(list_filter(events, lambda e: e.eventType = 'BUTTON_CLICK')) AS INTEGER) AS click_count
  FROM fd WHERE readable
)"""


def duck_tick_cte(source: str, order: str = "seq", gap_ms: int = 1_800_000, flush_ms: int = 60_000) -> str:
    """DuckDB statement of the tick rule's closed form over ``source``.

    ``source`` must have user_id, arrival_ms, ts_ms (filled) and the ``order``
    columns. Gives ``tk`` (per event: a0, kf, kc, klast, is_new, session_no,
    position, sess_last) and ``tsess`` (per session).
    """
    w = f"PARTITION BY user_id ORDER BY arrival_ms, {order}"
    return f"""
t0 AS (
  SELECT *, min(arrival_ms) OVER (PARTITION BY user_id) AS a0,
         max(ts_ms) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
         max(ts_ms) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi_before
  FROM {source}
),
t1 AS (
  SELECT *, CAST(floor((arrival_ms - a0) / {flush_ms}.0) AS BIGINT) + 1 AS kf FROM t0
),
t2 AS (
  SELECT *, greatest(kf, CAST(ceil((hi + {gap_ms} - a0) / {flush_ms}.0) AS BIGINT)) AS kc FROM t1
),
t3 AS (
  SELECT *, (lag(kc) OVER ({w}) IS NULL OR kf > lag(kc) OVER ({w})) AS is_new,
         CASE WHEN lead(kf) OVER ({w}) IS NULL THEN kc ELSE least(kc, lead(kf) OVER ({w}) - 1) END AS klast
  FROM t2
),
tk AS (
  SELECT *, CAST(sum(CAST(is_new AS INTEGER)) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
              AS session_no
  FROM t3
),
tk2 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, session_no ORDER BY arrival_ms, {order}) AS INTEGER) AS position,
         max(ts_ms) OVER (PARTITION BY user_id, session_no ORDER BY arrival_ms, {order}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess_last
  FROM tk
),
tsess AS (
  SELECT user_id, session_no, any_value(a0) AS a0, min(kf) AS kf, max(kc) AS kc, CAST(count(*) AS INTEGER) AS event_count,
         max(ts_ms) AS last_event_ms, min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
         arg_max(ts_ms, struct_pack(a := arrival_ms, o := {order})) AS latest_arrival_ts_ms,
         min(struct_pack(a := arrival_ms, o := {order})) AS first_ev
  FROM tk2 GROUP BY user_id, session_no
)"""
