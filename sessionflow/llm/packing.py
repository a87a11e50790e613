"""Pack documents into training sequences by cutting stock.

A document's tokens, closed by an end token, are cut into whole sequences and a rest.
Rests are counted by length, lengths rounded up by at most 1/64, and the histogram is cut into
patterns of one sequence each (see ``cutting``). Every length class hands out its places in
order, and pieces take them by their rank, so that each piece finds its sequence on its own.
The driver sees the histogram only, whose size is fixed by the sequence length.

Defined results: null and empty texts have the end token alone; repeated rows are packed as often as they occur;
an empty table gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, stored
from sessionflow.llm.cutting import cut, length_classes
from sessionflow.llm.numbering import numbered
from sessionflow.llm.tokens import token_ids, tokenizer

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
VOCABULARY = "byte_bpe_50k.tiktoken"

_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("size_class", pa.int32())]
)


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary: bytes, most: int) -> Iterator[pa.RecordBatch]:
    encoding, classes = tokenizer(vocabulary), length_classes(most)
    for batch in batches:
        rows = []
        for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.array([*token_ids(encoding, text.as_py() or ""), END_TOKEN], "<u4").tobytes()
            n = len(ids) // 4
            for start in range(0, n, most):
                length = min(most, n - start)
                rows.append((name, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n))
        if rows:
            columns = list(zip(*rows))
            place = np.searchsorted(classes, columns[2]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, place], _PIECE)], schema=_PIECE)


def pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` tokens, with the class of their length."""
    with open(vocabulary, "rb") as f:
        read = functools.partial(_pieces, vocabulary=f.read(), most=most)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int"
    )


def places(patterns: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """For each length class, runs of places: first rank, first sequence, places in each sequence."""
    out: dict[int, list] = {}
    given, sequence = {}, 0
    for pattern, bins in patterns:
        for c in np.flatnonzero(pattern).tolist():
            out.setdefault(c, []).append((given.get(c, 0), sequence, int(pattern[c])))
            given[c] = given.get(c, 0) + int(pattern[c]) * bins
        sequence += bins
    return {c: np.array(runs).T for c, runs in out.items()}


def _placed(batches: Iterable[pa.RecordBatch], runs: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``sequence_id`` of each piece, from the rank in its length class."""
    for batch in batches:
        size_class, rank = batch["size_class"].to_numpy(), batch["rank"].to_numpy()
        found = np.zeros(batch.num_rows, np.int64)
        for c in np.unique(size_class).tolist():
            own = size_class == c
            first, sequence, each = runs[c]
            run = np.searchsorted(first, rank[own], side="right") - 1
            found[own] = sequence[run] + (rank[own] - first[run]) // each[run]
        yield batch.append_column("sequence_id", pa.array(found))


def pack(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    cut_up = stored(pieces(docs, vocabulary, most), "pieces")
    classes = length_classes(most)
    wanted = np.zeros(len(classes), np.int64)
    for r in cut_up.groupBy("size_class").count().collect():
        wanted[r.size_class] = r["count"]
    runs = places(cut(classes, wanted, most))
    ranked = numbered(cut_up, F.col("size_class"), ["doc_id", "start", "ids_crc32"], "rank")
    schema = ", ".join(f"{n} {t}" for n, t in ranked.dtypes) + ", sequence_id long"
    placed = ranked.mapInArrow(functools.partial(_placed, runs=runs), schema)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("size_class", "rank")


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus as sequences of at most 1,024 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
