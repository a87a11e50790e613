"""Exact top-k search by inner product with norm buckets.

Vectors are sorted by length and packed into buckets, so those of a bucket are nearly equally
long. A first look at the longest vectors gives each query a score that its k-th best cannot
fall below. Divided by the lengths of the query and of a bucket's longest vector, it is
the least cosine that a vector there needs. A need above 1 skips the bucket. A high need prunes by coordinate:
where the query is largest, a vector with this cosine must lie in a narrow range. A low one prunes
by length: only the first vectors of the bucket are long enough. What is left is multiplied out exactly.

Queries are packed into blocks. Which blocks a bucket must meet is settled on their lengths and scores alone; then
those blocks are copied to the bucket, and every pair returns at most k results a query.

Defined results: vectors that are null or hold a null or non-finite component, and rows without an id, take no
part; vectors of different dimension do not meet; of equal scores the smaller ids win; rows under one id are not
results for each other; an empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import map_batches, stored
from sessionflow.sources.tables import read_table

K = 10
# A component x counts as floor(SCALE * x).
SCALE = 1024
BUCKET_VECTORS, QUERY_VECTORS = 1024, 256
# From this needed cosine on, coordinates prune more than lengths.
COORDINATE_COSINE = 0.4
# Sums below this are exact in floating point.
EXACT = float(1 << 53)
# Buckets of one dimension are dealt into so many parts when they are matched with query blocks.
PARTS = 64
_PACKED = "dimensions int, longest double, ids binary, vectors binary"


def _whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Valid vectors as whole numbers, with their length and dimension."""
    ids, vectors, lengths = [], [], []
    for name, v in zip(batch["id"].to_pylist(), batch["embedding"]):
        if name is None or not v.is_valid or v.values.null_count:
            continue
        x = np.floor(v.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if np.isfinite(x).all():
            ids.append(name)
            vectors.append(x.astype(np.int64))
            lengths.append(float(np.sqrt((x * x).sum())))
    columns = [
        pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.int64())), pa.array(lengths, pa.float64()),
        pa.array([len(v) for v in vectors], pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "vector", "length", "dimensions"])


def _packed(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows in their order as packed blocks of one dimension, at most ``size`` vectors each."""
    for batch in batches:
        dimensions, lengths = batch["dimensions"].to_numpy(), batch["length"].to_numpy()
        ids, flat = batch["id"].to_numpy(), batch["vector"].flatten().to_numpy()
        begin = np.concatenate([[0], np.cumsum(dimensions)])
        edges = np.flatnonzero(np.diff(dimensions)) + 1
        cuts = [c for a, b in zip([0, *edges], [*edges, len(ids)]) for c in range(a, b, size)] + [len(ids)]
        rows = [
            {"dimensions": int(dimensions[a]), "longest": float(lengths[a:b].max()), "ids": ids[a:b].tobytes(), "vectors": flat[begin[a] : begin[b]].tobytes()}
            for a, b in zip(cuts, cuts[1:])
            if b > a
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("dimensions", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(vectors, np.int64).reshape(len(names), -1)


def _best(names: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller names."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((names[keep], -scores[keep]))[:k]]


class Bucket:
    """Vectors sorted by length, longest first."""

    def __init__(self, ids: bytes, vectors: bytes):
        names, rows = _unpacked(ids, vectors)
        length = np.sqrt((rows.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        self.names, self.rows, self.length = names[order], rows[order], length[order]
        self.real = self.rows.astype(np.float64)
        self.unit = np.asfortranarray(self.real / np.maximum(self.length, 1e-300)[:, None])

    def candidates(self, query: np.ndarray, size: float, floor: float) -> np.ndarray | slice:
        """Vectors that may score ``floor`` or more with ``query``, whose length is ``size``."""
        if floor <= 0 or not size or not self.length[0]:
            return slice(None) if floor <= 0 else slice(0)
        need = floor / (size * self.length[0]) * (1 - 1e-9)
        if need > 1:
            return slice(0)
        if need < COORDINATE_COSINE:
            return slice(int(np.searchsorted(-self.length, -floor / size * (1 - 1e-9), side="right")))
        axis = int(np.abs(query).argmax())
        middle, most = query[axis] / size, np.sqrt((1 - need**2) * max(1 - (query[axis] / size) ** 2, 0)) + 1e-9
        # Whoever has a cosine above the need lies in the range of the need, or beyond it on the query's side.
        side = self.unit[:, axis] if middle > 0 else -self.unit[:, axis]
        return np.flatnonzero(side >= abs(middle) * need - most)

    def search(self, name: int, query: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Names and scores of the query's k best vectors here that score ``floor`` or more."""
        real = query.astype(np.float64)
        size = float(np.sqrt(real @ real))
        own = self.candidates(real, size, floor)
        names = self.names[own]
        if size * self.length[0] < EXACT:
            scores = (self.real[own] @ real).astype(np.int64)
        else:
            scores = self.rows[own] @ query
        if (names == name).any():
            names, scores = names[names != name], scores[names != name]
        best = _best(names, scores, k)
        return names[best], scores[best]


def _floors(batch: pa.RecordBatch, seed: tuple[bytes, bytes], k: int) -> pa.RecordBatch:
    """``floors``: for each query, the k-th best score among the seed's vectors, or minus infinity.

    ``reach`` is the least length of a vector that could give one of the block's queries its floor.
    """
    bucket, out, reach = Bucket(*seed), [], []
    for ids, vectors in zip(batch["ids"].to_pylist(), batch["vectors"].to_pylist()):
        names, queries = _unpacked(ids, vectors)
        floors = np.full(len(names), -np.inf)
        if queries.shape[1] == bucket.rows.shape[1]:
            for i, (n, q) in enumerate(zip(names, queries)):
                scores = bucket.search(n, q, -np.inf, k)[1]
                floors[i] = scores[-1] if len(scores) == k else -np.inf
        out.append(floors.tobytes())
        size = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        least = np.full(len(names), -np.inf)
        np.divide(floors, size, out=least, where=(floors > 0) & (size > 0))
        reach.append(float(least.min()) * (1 - 1e-9))
    return batch.append_column("floors", pa.array(out, pa.binary())).append_column("reach", pa.array(reach, pa.float64()))


def meetings(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """``block`` and ``bucket`` of each pair in which a query may find one of its best.

    ``blocks`` has block, dimensions and reach, ``buckets`` bucket, dimensions and longest.
    """
    dealt = buckets.select("bucket", "dimensions", "longest", F.pmod(F.xxhash64("bucket"), F.lit(PARTS)).alias("part"))
    asked = blocks.select("block", "dimensions", "reach", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    return dealt.join(asked, ["dimensions", "part"]).where("longest >= reach").select("block", "bucket")


def _searched(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    found = [[np.zeros(0, np.int64)] * 3]
    for row in batch.to_pylist():
        bucket = Bucket(row["ids"], row["vectors"])
        names, queries = _unpacked(row["query_ids"], row["query_vectors"])
        for n, q, floor in zip(names, queries, np.frombuffer(row["floors"])):
            ids, scores = bucket.search(n, q, floor, k)
            found.append([np.full(len(ids), n), ids, scores])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` best among all other ``vectors``.

    ``vectors`` has vec_id and embedding; ``is_query``, a condition on ``id``, marks the queries.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    whole = stored(map_batches(rows, _whole, "id long, vector array<long>, length double, dimensions int"), "whole_vectors")
    by_length = whole.repartitionByRange("dimensions", F.desc("length"), "id").sortWithinPartitions("dimensions", F.desc("length"), "id")
    buckets = by_length.mapInArrow(functools.partial(_packed, size=BUCKET_VECTORS), _PACKED)
    buckets = stored(buckets.withColumn("bucket", F.monotonically_increasing_id()), "vector_buckets")
    queries = whole.where(is_query).repartition("dimensions", F.pmod("id", F.lit(1009))).sortWithinPartitions("dimensions")
    blocks = queries.mapInArrow(functools.partial(_packed, size=QUERY_VECTORS), _PACKED)
    seed = buckets.orderBy(F.desc("longest")).select("ids", "vectors").first()
    if seed is None:
        return whole.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score"))
    blocks = map_batches(blocks, _floors, f"{_PACKED}, floors binary, reach double", seed=(bytes(seed.ids), bytes(seed.vectors)), k=k)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "query_blocks")
    asked = meetings(blocks, buckets).join(
        blocks.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "floors"), "block"
    )
    pairs = asked.join(buckets.select("bucket", "ids", "vectors"), "bucket").drop("block", "bucket")
    found = map_batches(pairs, _searched, "query_id long, vec_id long, score long", k=k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("id") % 100 == 0)
