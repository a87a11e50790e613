"""Distributed weighted cuts and gapless numbers.

Both avoid sorting a whole group in one task: a cut is found digit by digit
from histograms, and a group is numbered in hashed parts whose sizes give each
part its first number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def weighted_cuts(df: DataFrame, goals: DataFrame, group: str, digits: int) -> DataFrame:
    """Per group, the position where the running weight reaches the goal.

    ``df`` has ``group``, ``position`` (from 0 to below 2 ** (16 * digits)) and
    ``weight``; ``goals`` has ``group`` and ``goal``. Returns ``group``, ``cut``,
    ``before`` (what the smaller positions weigh) and ``at`` (what the position
    itself weighs). Groups with a goal of 0, or without rows, have no row; a goal
    beyond the group's weight gives the last position. Groups must be few enough for
    the driver to hold one row of each.

    Each pass reads one 16-bit digit: it sums the weights of at most 65,536
    cells a group, map-side first, and keeps the cell that holds the goal.
    """
    found = goals.where("goal > 0").select(
        group, "goal", F.lit(0).cast("long").alias("cut"), F.lit(0.0).alias("before"), F.lit(0.0).alias("at")
    )
    for digit in reversed(range(digits)):
        low = digit * DIGIT_BITS
        cells = (
            df.join(found, group)
            .where(F.shiftright("position", low + DIGIT_BITS) == F.col("cut"))
            .groupBy(group, "goal", "before", F.shiftright("position", low).alias("cell"))
            .agg(F.sum("weight").cast("double").alias("at"))
        )
        ahead = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        ahead_at = F.col("before") + F.coalesce(F.sum("at").over(ahead), F.lit(0.0))
        holding = (
            cells.select(group, "goal", "cell", "at", ahead_at.alias("ahead"))
            .where("ahead < goal")
            .groupBy(group, "goal")
            .agg(F.max_by(F.struct("cell", "ahead", "at"), "cell").alias("last"))
        )
        last = holding.select(
            group, "goal", F.col("last.cell").alias("cut"), F.col("last.ahead").alias("before"), F.col("last.at").alias("at")
        )
        found = df.sparkSession.createDataFrame(last.collect(), last.schema)
    return found.drop("goal")


def numbered(
    df: DataFrame, group: Column, order: Sequence[str], name: str, rows_per_task: int = 50_000
) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each group, without gaps.

    A group is dealt by a hash of ``order`` into parts, enough that a group of
    all rows still has about ``rows_per_task`` in each; ``order`` ranks the rows
    of a part. ``df`` is read three times, so store it first.
    """
    parts = max(1, math.ceil(df.count() / rows_per_task))
    dealt = df.withColumns({"_group": group, "_part": F.pmod(F.xxhash64(*order), F.lit(parts))})
    ahead = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy("_group", "_part")
        .agg(F.count("*").alias("_n"))
        .select("_group", "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_first"))
    )
    within = F.row_number().over(Window.partitionBy("_group", "_part").orderBy(*order))
    return (
        dealt.withColumn(name, within.cast("long") - 1)
        .join(first, ["_group", "_part"])
        .withColumn(name, F.col(name) + F.col("_first"))
        .drop("_group", "_part", "_first")
    )
