"""Exact order statistics without gathering a column in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.timeunits import MINUTE_MS, floor_to


def lower_median_ms(df: DataFrame, col: str) -> int | None:
    """Exact lower median of a millisecond column (the lower middle value).

    Two bounded passes instead of a sort: a per-minute histogram locates the
    minute holding the target rank, then a per-millisecond histogram of that
    minute alone finds the value. Each histogram is at most the data's span
    in minutes, respectively 60,000 rows, however many rows the table has.
    """
    c = F.col(col)
    minutes = df.where(c.isNotNull()).groupBy(floor_to(c, MINUTE_MS).alias("m")).count().orderBy("m").collect()
    n = sum(r["count"] for r in minutes)
    if n == 0:
        return None
    target = (n - 1) // 2 + 1
    seen = 0
    for r in minutes:
        if seen + r["count"] >= target:
            inside = (
                df.where((c >= r["m"]) & (c < r["m"] + MINUTE_MS)).groupBy(c.alias("v")).count().orderBy("v").collect()
            )
            for s in inside:
                seen += s["count"]
                if seen >= target:
                    return s["v"]
        seen += r["count"]
    return None
