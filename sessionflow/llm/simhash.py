"""Near-duplicate groups by SimHash, found with Golay-code fuzzy keys.

A document's fingerprint takes each of its 64 bits by majority over the hashes of
its word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Equal fingerprints are one node from the start. To find all pairs within 4 bits, a
fingerprint is cut into three segments, and each segment is decoded to nearby codewords
of the Golay code, whose numbers are its keys: segments up to 2 bits apart share one. Of
4 differing bits, either a segment has none, and then another has at most 2; or
every segment has one or two. So two families of keys miss no pair:

* one segment's own bits with a key of another segment;
* keys of the first two segments with 7 bits of the third, of whose three parts one must agree.

Fingerprints that share a key are compared exactly. Only as many links are kept as hold
together what a key brings together, never all pairs.

Defined results: null text is a text of no words; all texts of no words have fingerprint zero and are
linked; a null id gets its group's smallest id, or null; repeated rows are returned
as often as they occur; extra columns are ignored by ``near_duplicates`` and kept by ``without_copies``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sessionflow.llm import golay
from sessionflow.llm.common import documents, fresh, map_batches, stored, text_bytes
from sessionflow.llm.components import components

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DISTANCE = 4
# Low bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Up to so many fingerprints of one key are compared in one task; more are dealt out in blocks.
RUN_ROWS = 50_000

_BIT = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = np.arange(8) * 256


def _near(fps: np.ndarray, other, distance: int) -> np.ndarray:
    return np.bitwise_count((fps ^ other).view(np.uint64)) <= distance


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BIT).ravel() * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def _fingerprints(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    raw, at = text_bytes(batch["text"])
    found = np.fromiter(
        (fingerprint(raw[a:b].tobytes(), shingle_words) for a, b in zip(at[:-1], at[1:])), np.uint64, batch.num_rows
    )
    return batch.drop_columns("text").append_column("fp", pa.array(found.view(np.int64)))


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with ``fp`` (the fingerprint's bits as a signed long) in place of ``text``."""
    rows = rows.select(*[c for c in rows.columns if c != "text"], "text")
    kept = ", ".join(f"{n} {t}" for n, t in rows.drop("text").dtypes)
    return map_batches(rows, _fingerprints, f"{kept}, fp long", shingle_words=shingle_words)


def _keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """All keys of each fingerprint: on average about 115."""
    fp = batch["fp"].to_numpy()
    own = [fp >> low & ((1 << bits) - 1) for low, bits in SEGMENTS]
    near = [golay.keys(s).astype(np.int64) for s in own]
    real = [np.arange(golay.KEYS) < golay.key_counts(s)[:, None] for s in own]
    out, rows = [], []

    def add(family: int, key: np.ndarray, use: np.ndarray) -> None:
        row = np.nonzero(use)[0]
        out.append(key[use] | family << 40)
        rows.append(fp[row])

    pairs = [(i, j) for i in range(3) for j in range(3) if i != j]
    for family, (i, j) in enumerate(pairs):
        add(family, own[i][:, None] << 12 | near[j], real[j])
    both = (near[0][:, :, None] << 12 | near[1][:, None, :]) << 7
    use = real[0][:, :, None] & real[1][:, None, :]
    for part in range(3):
        add(len(pairs) + part, both | (own[2] >> 7 * part & 127)[:, None, None], use)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(out)), pa.array(np.concatenate(rows))], ["key", "fp"])


def _tree(fps: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that are linked within one run, none of them needless."""
    left, queue = fps, []
    while left.size:
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        near = _near(left, x, distance)
        if near.any():
            got, left = left[near], left[~near]
            queue.extend(got)
            yield np.full(len(got), x), got


def _links_of(key: np.ndarray, fp: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the runs of equal keys."""
    start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    length = np.diff(start, append=len(key))
    few = np.repeat(length <= 3, length)
    for step in (1, 2):
        i = np.flatnonzero(few[:-step] & (key[step:] == key[:-step]))
        i = i[_near(fp[i], fp[i + step], distance)]
        yield fp[i], fp[i + step]
    for s, n in zip(start[length > 3], length[length > 3]):
        yield from _tree(fp[s : s + n], distance)


_LINKS = "a long, b long, run long, n long"


def _linked(batches: Iterable[pa.RecordBatch], distance: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by key. A run of more than ``most`` rows gives one row with its key and length."""
    key = fp = np.zeros(0, np.int64)
    long_key, long_rows = None, 0

    def long_run() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": None, "b": None, "run": long_key, "n": long_rows}], schema)

    schema = pa.schema([(c, pa.int64()) for c in ("a", "b", "run", "n")])
    for batch in chain(batches, [None]):
        if batch is not None:
            key, fp = np.concatenate([key, batch["key"].to_numpy()]), np.concatenate([fp, batch["fp"].to_numpy()])
            if long_key is not None:
                n = int(np.searchsorted(key, long_key, side="right"))
                long_rows += n
                key, fp = key[n:], fp[n:]
                if key.size:
                    yield long_run()
                    long_key = None
            if not key.size:
                continue
            end = int(np.searchsorted(key, key[-1]))  # the last run may go on
        else:
            end = len(key)
            if long_key is not None:
                yield long_run()
        if end:
            found = [x for x in _links_of(key[:end], fp[:end], distance) if len(x[0])]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none], schema=schema)
        key, fp = key[end:], fp[end:]
        if len(key) > most:
            long_key, long_rows = int(key[0]), len(key)
            key, fp = key[:0], fp[:0]


def _within(keyed: DataFrame, distance: int, most: int) -> DataFrame:
    spread = keyed.repartition("key").sortWithinPartitions("key")
    return spread.mapInArrow(functools.partial(_linked, distance=distance, most=most), _LINKS)


def links(nodes: DataFrame, distance: int = MAX_DISTANCE, run_rows: int = RUN_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` up to ``distance`` (4 at most) bits apart."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs up to {MAX_DISTANCE} bits apart")
    keyed = map_batches(nodes.select("fp"), _keys, "key long, fp long")
    found = stored(_within(keyed, distance, run_rows), "fingerprint_links")
    long = found.where("run is not null").select(F.col("run").alias("key"), F.ceil(F.col("n") / (run_rows / 2)).alias("blocks"))
    if long.isEmpty():
        return found.select("a", "b")
    # Blocks of a long run meet in pairs, each pair a run of its own.
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    met = (
        keyed.join(long, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "fp")
    )
    return found.where("run is null").select("a", "b").union(_within(met, distance, 1 << 40).select("a", "b"))


def _groups(rows: DataFrame, distance: int) -> DataFrame:
    """For each distinct ``fp``: its group's ``root``, and ``component_id``, the smallest ``id`` there."""
    nodes = stored(rows.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint_nodes")
    roots = components(links(nodes, distance)).withColumnRenamed("node", "fp")
    rooted = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return stored(rooted.join(named, "root").select("fp", "root", "component_id"), "fingerprint_groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, fp, and component_id, the smallest id of its group."""
    rows = stored(fingerprints(docs.select(F.col("doc_id").alias("id"), "text"), shingle_words), "fingerprints")
    return rows.join(_groups(rows, distance), "fp").select(F.col("id").alias("doc_id"), "fp", "component_id")


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id.

    Rows are told apart by a number that is stored with them, so repeated and
    missing ids do no harm.
    """
    number = fresh(docs, "_number")
    whole = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")
    rows = fingerprints(whole.select(F.col(number).alias("row"), F.col("doc_id").alias("id"), "text"), shingle_words)
    rows = stored(rows, "fingerprints")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = rows.join(_groups(rows, distance), "fp").groupBy("root").agg(first.alias("first"))
    return whole.join(kept.select(F.col("first.row").alias(number)), number, "left_semi").drop(number)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
