"""Shard a corpus by a k-d tree over its metadata.

The tree starts with all documents in one node. Each node is split along the
metadata dimension in which it is widest, at the weighted median of the bytes,
until a leaf holds one shard's share. Documents that are alike in length,
source and language so end up together, and shards have nearly equal bytes.

All nodes of a level are split by the same few aggregations, whatever the number
of documents; the driver sees one row a node. Where many documents share a value
(a source may hold a third of them), a checksum of the text orders them, and then a hash of
the id. So equal texts share a shard, but for the few groups on which a cut must fall.

Defined results: null text has no bytes; null metadata is a value of its own; equal rows
go to one shard; an empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, stored
from sessionflow.llm.numbering import numbered, weighted_cuts

SHARDS = 16


def _category(name: str):
    """A place between 0 and 1 for each value of a text column."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(name), F.lit("\0"))), F.lit(1 << 20)) / float(1 << 20)


def _splits(placed: DataFrame, leaves: dict[int, int], dimensions: list[str]) -> list[tuple]:
    """For each node of several shards: node, axis, low, width, goal (bytes left of the cut)."""
    ends = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
    out = []
    for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes"), *ends).collect():
        if (n := leaves[r.shard]) > 1:
            widths = [r[f"high_{d}"] - r[f"low_{d}"] for d in dimensions]
            axis = max(range(len(dimensions)), key=widths.__getitem__)
            out.append((r.shard, axis, float(r[f"low_{dimensions[axis]}"]), widths[axis] or 1.0, r.bytes * (n // 2) / n))
    return out


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``; they have ``id``, ``size``, ``text_crc32`` and the dimensions.

    A dimension's values lie between 0 and 1. While the tree grows, a node bears
    the number of its first shard.
    """
    spark = rows.sparkSession
    placed, leaves = rows.withColumn("shard", F.lit(0)), {0: shards}
    while splits := _splits(placed, leaves, dimensions):
        plan = spark.createDataFrame(splits, "shard int, axis int, low double, width double, goal double")
        value = (F.element_at(F.array(*dimensions), F.col("axis") + 1) - F.col("low")) / F.col("width")
        # 16 bits each of the value, of a hash that keeps equal texts together, and of one that orders those.
        text, own = (F.pmod(F.xxhash64(c), F.lit(1 << 16)) for c in ("text_crc32", "id"))
        position = F.shiftleft(F.floor(value * 65_535), 32) + F.shiftleft(text, 16) + own
        ranked = placed.join(F.broadcast(plan), "shard", "left").withColumn("position", position)
        cuts = weighted_cuts(
            ranked.where("axis is not null").select("shard", "position", F.col("size").alias("weight")),
            plan.select("shard", "goal"), "shard", 3,
        )
        goal = {s[0]: s[-1] for s in splits}
        ends = [(r.shard, r.cut + int(r.before + r["at"] / 2 < goal[r.shard]), leaves[r.shard] // 2) for r in cuts.collect()]
        ends = spark.createDataFrame(ends, "shard int, end long, step int")
        step = F.when(F.col("position") >= F.col("end"), F.col("step")).otherwise(0)
        placed = ranked.join(F.broadcast(ends), "shard", "left").withColumn("shard", F.col("shard") + step)
        # Stored, a level is worked out once, not again for each level below it.
        placed = stored(placed.select(*rows.columns, "shard"), "shard_level")
        leaves = {
            k: n
            for first, count in leaves.items()
            for k, n in (((first, 1),) if count == 1 else ((first, count // 2), (first + count // 2, count - count // 2)))
        }
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, and its slot there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    rows = stored(
        docs.select(
            F.col("doc_id").alias("id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            (F.least(F.log2(size), F.lit(32.0)) / 32).alias("length"),
            _category("source").alias("origin"), _category("lang").alias("language"),
        ),
        "shard_metadata",
    )
    placed = kd_shards(rows, ["length", "origin", "language"], shards).select("id", "size", "text_crc32", "shard")
    return numbered(placed, F.col("shard"), ["id", "text_crc32"], "slot").withColumnRenamed("id", "doc_id")


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in shards of nearly equal bytes."""
    return shard_documents(documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
