"""Vectors compressed to short codes, with one codebook for each part of their dimensions.

A vector is cut into parts, and each part is replaced by the place of its nearest codebook entry. Codebooks
are learnt from all vectors in whole numbers, so the result is the same in any order of rows. Each task
puts its vectors' parts into lexicographic tries (``trie``) once; every round of learning walks them, and
only the sums for each entry leave the tasks.

Defined results: vectors that are null or hold a null or non-finite component take no part, nor do
rows without an id and vectors of another dimension than the smallest id's. Components beyond 65,536 count as that.
Repeated rows each count. With fewer vectors than entries the codebooks are shorter. A dimension that 8 does not
divide gives parts that differ by one. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.sizing import broadcast_if_small
from sessionflow.llm.common import map_batches, stored
from sessionflow.llm.trie import Trie
from sessionflow.sources.tables import read_table

# A component x counts as floor(SCALE * x), at most LARGEST, which keeps all sums exact.
SCALE, LARGEST = 4096, 1 << 28
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Vectors whose parts share one set of tries.
CHUNK = 65_536


def _whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each vector as 32-bit whole numbers, or null if it takes no part."""
    vectors = batch["embedding"]
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(x))])
    valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (odd[ends[1:]] == odd[ends[:-1]])
    scaled = np.clip(np.floor(np.nan_to_num(x) * SCALE), -LARGEST, LARGEST).astype(np.int32)
    buffers = [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(scaled)]
    packed = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
    packed = pc.if_else(pa.array(valid), packed, pa.scalar(None, pa.binary()))
    return pa.RecordBatch.from_arrays([batch["id"], packed, batch["label"]], ["id", "vector", "label"])


def _edges(width: int) -> list[tuple[int, int]]:
    cuts = np.concatenate([[0], np.cumsum([len(p) for p in np.array_split(np.arange(width), PARTS)])])
    return list(zip(cuts.tolist(), cuts[1:].tolist()))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), width)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _tries(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The distinct parts of each chunk, sorted, with their numbers."""
    for chunk in _chunks(batches):
        vectors = _matrix(chunk["vector"], width)
        for part, (a, b) in enumerate(_edges(width)):
            trie = Trie(vectors[:, a:b])
            columns = [[part], [trie.rows.tobytes()], [trie.weights.astype(np.int64).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["part", "rows", "weights"])


def _sums(batch: pa.RecordBatch, codebooks: list[np.ndarray]) -> pa.RecordBatch:
    """What each trie adds to each component of each entry."""
    out = []
    for row in batch.to_pylist():
        entries, weights = codebooks[row["part"]], np.frombuffer(row["weights"], np.int64)
        rows = np.frombuffer(row["rows"], np.int32).reshape(len(weights), entries.shape[1])
        for entry, (total, n) in enumerate(zip(*Trie.of_sorted(rows, weights).sums(entries))):
            if n:
                out.append((row["part"], entry, total.tolist(), int(n)))
    names = ["part", "entry", "total", "n"]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def _coded(batches: Iterable[pa.RecordBatch], width: int, codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector's code, as two hex digits a part, and its squared distance to what the code stands for."""
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)], "S2")
    for chunk in _chunks(batches):
        vectors = _matrix(chunk["vector"], width)
        code, error = np.zeros((len(vectors), PARTS), "S2"), np.zeros(len(vectors), np.int64)
        for part, (a, b) in enumerate(_edges(width)):
            trie = Trie(vectors[:, a:b])
            best, distance = trie.nearest(codebooks[part])
            code[:, part] = digits[best[trie.places]]
            error += distance[trie.places]
        text = pa.array(code.view(f"S{2 * PARTS}").ravel()).cast(pa.string())
        table = pa.table({"vec_id": chunk["id"], "label": chunk["label"], "code": text, "error": error})
        yield from table.combine_chunks().to_batches()


def learnt_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook a part, learnt from all ``vectors`` (a binary column ``vector``) beginning with the rows of ``first``."""
    width = first.shape[1]
    codebooks = [first[:, a:b].astype(np.int64) for a, b in _edges(width)]
    make = functools.partial(_tries, width=width)
    tries = stored(vectors.select("vector").mapInArrow(make, "part int, rows binary, weights binary"), "part_tries")
    position = F.posexplode("total").alias("position", "total")
    for _ in range(rounds):
        sums = map_batches(tries, _sums, "part int, entry int, total array<long>, n long", codebooks=codebooks)
        means = sums.select("part", "entry", "n", position).groupBy("part", "entry", "position").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
        # At most one row for each component of each entry.
        for r in means.collect():
            codebooks[r.part][r.entry, r.position] = r.total // r.n
    return codebooks


def digest(codebooks: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(c) for book in codebooks for c in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of ``vectors`` with vec_id, embedding and label.

    ``code`` has two hex digits a part; ``error`` is the squared distance between a vector and its code's entries;
    ``label_error`` adds the errors of all vectors with the same label.
    """
    label = vectors.schema["label"].dataType.simpleString()
    rows = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), "embedding", "label")
    whole = stored(map_batches(rows, _whole, f"id long, vector binary, label {label}").where("vector IS NOT NULL"), "whole_vectors")
    smallest = whole.orderBy("id", "vector").select("vector").first()
    width = len(smallest.vector) // 4 if smallest else 0
    whole = whole.where(F.octet_length("vector") == 4 * width)
    first = [bytes(r.vector) for r in whole.orderBy("id", "vector").select("vector").limit(ENTRIES).collect()]
    codebooks = learnt_codebooks(whole, np.frombuffer(b"".join(first), np.int32).reshape(len(first), width)) if first else []
    make = functools.partial(_coded, width=width, codebooks=codebooks)
    coded = stored(whole.mapInArrow(make, f"vec_id long, label {label}, code string, error long"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all stored vectors."""
    return compress(read_table(spark, base_dir, "embeddings"))
