"""Deterministic session identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given values.

    Each value is written as ``<length>:<text>`` and the pieces joined with
    commas, so no value can run into the next; the text is hashed with
    SHA-256 and the first 128 bits are written in the 8-4-4-4-12 form of the
    feed's ids. Reruns, retries and every snapshot of a session give the
    same id.
    """
    pieces = []
    for p in parts:
        text = F.coalesce(p.cast("string"), F.lit(""))
        pieces.append(F.concat(F.length(text).cast("string"), F.lit(":"), text))
    h = F.sha2(F.concat_ws(",", *pieces), 256)
    return F.regexp_replace(
        F.substring(h, 1, 32), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )
