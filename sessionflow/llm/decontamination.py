"""Benchmark passages in a training corpus.

Every window of consecutive benchmark words is a phrase. Each task takes its documents in shards of bounded size,
builds an index over a shard's words (``fmindex``), searches all phrases in it at once and joins the places where they
occur to spans of words to remove. Words that no phrase holds end a run; runs shorter than the shortest phrase are
left out of the index, since they can't hold one.

The benchmark goes to the tasks in blocks of bounded size. If it needs several, the corpus is
read once for each, and the spans found so far go along.

Defined results: null and empty texts have no words; an item without words has no phrase; one of fewer words than a window is
a single phrase. Items with equal ids count once; those without an id are found but not listed. Repeated documents each
have a row. Without a benchmark nothing is found; an empty corpus gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, groups_of_bytes, stored, text_bytes
from sessionflow.llm.fmindex import FMIndex
from sessionflow.sources.tables import read_table

WINDOW = 10
# Text of the documents that share an index, benchmark text that goes to all tasks at once, and places looked up at once.
SHARD_BYTES, BENCHMARK_BYTES, OCCURRENCES = 4 << 20, 1 << 20, 1 << 20

# A word is a longest run of letters, digits and non-ASCII characters; A to Z count as a to z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_END = b"\0"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


class Phrases:
    """Distinct windows of benchmark items as rows of word numbers from 1, filled up with 0 at the front."""

    def __init__(self, items: Iterable[tuple[str | None, list[str]]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.names: list[str] = []
        found: dict[tuple[int, ...], list[int]] = {}
        for text, names in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            own = range(len(self.names), len(self.names) + len(names))
            self.names.extend(names)
            for phrase in {tuple(ids[i : i + window]) for i in range(max(1, len(ids) - window + 1))} if ids else ():
                found.setdefault(phrase, []).extend(own)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.rows = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(self.rows, found):
            row[window - len(phrase) :] = phrase
        # Items of each phrase, one after the other.
        self.items = np.array([i for own in found.values() for i in own], np.int64)
        self.first_item = np.concatenate([[0], np.cumsum([len(own) for own in found.values()])]).astype(np.int64)

    def numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, 0 for words of no phrase and after each text; and where each text ends."""
        end = len(self.numbers) + 1
        plain = (b" " + _END + b" ").join([*(t.translate(_LETTERS) for t in texts), b""]).split()
        ids = np.fromiter(map({**self.numbers, _END: end}.get, plain, repeat(0)), np.int64, len(plain))
        ends = np.flatnonzero(ids == end)
        ids[ends] = 0
        return ids, ends


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, with the place of their range."""
    sizes = last - first
    of = np.repeat(np.arange(len(first)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of]


def occurrences(ids: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and the positions in ``ids`` where they occur, at most about OCCURRENCES at once."""
    if not len(phrases.rows):
        return
    stops = np.flatnonzero(ids == 0)
    run = np.diff(stops, prepend=-1)  # with its end
    kept = np.repeat(run > phrases.lengths.min(), run)
    places = np.flatnonzero(kept)
    if not len(places):
        return
    index = FMIndex(ids[places], len(phrases.numbers))
    low, high = index.search(phrases.rows)
    hit = np.flatnonzero(high > low)
    # A frequent phrase is cut into several ranges.
    part, starts = _spread(low[hit] // OCCURRENCES, (high[hit] - 1) // OCCURRENCES + 1)
    first = np.maximum(low[hit][part], starts * OCCURRENCES)
    last = np.minimum(high[hit][part], (starts + 1) * OCCURRENCES)
    group = np.cumsum(last - first) // OCCURRENCES
    for g in np.unique(group):
        own = group == g
        of, suffixes = _spread(first[own], last[own])
        yield hit[part[own]][of], places[index.locate(suffixes)]


def _shard(texts: list[bytes], phrases: Phrases, known: list[list[int]], listed: list[list[str]]) -> tuple[list, ...]:
    """Per text: number of words, number of words in spans, spans as start and end one after the other, and items."""
    ids, ends = phrases.numbered(texts)
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    change = np.zeros(len(ids) + 1, np.int64)
    for begin, spans in zip(begins, known):
        for start, end in zip(spans[::2], spans[1::2]):
            change[begin + start] += 1
            change[begin + end] -= 1
    pairs = [np.zeros(0, np.int64)]
    for phrase, at in occurrences(ids, phrases):
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[phrase], -1)
        pairs.append(np.unique(np.searchsorted(ends, at) * len(phrases.rows) + phrase))
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    text_of = np.searchsorted(ends, edges[::2])
    items = [set(own) for own in listed]
    found = np.unique(np.concatenate(pairs))
    text, phrase = np.divmod(found, max(1, len(phrases.rows)))
    of, item = _spread(phrases.first_item[phrase], phrases.first_item[phrase + 1])
    for pair in np.unique(text[of] * max(1, len(phrases.names)) + phrases.items[item]).tolist():
        owner, name = divmod(pair, max(1, len(phrases.names)))
        items[owner].add(phrases.names[name])
    spans: list[list[int]] = [[] for _ in texts]
    for owner, start, end in zip(text_of.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        spans[owner] += [start - int(begins[owner]), end - int(begins[owner])]
    return (ends - begins).tolist(), [sum(s[1::2]) - sum(s[::2]) for s in spans], spans, [sorted(i) for i in items]


_FOUND = "doc_id long, text string, n_words long, n_hit long, spans array<long>, items array<string>"


def _searched(batches: Iterable[pa.RecordBatch], phrases: Phrases, last: bool) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())]
    names = ["doc_id", "text", "n_words", "n_hit", "spans", "items"]
    for batch in batches:
        raw, at = text_bytes(batch["text"])
        for a, b in groups_of_bytes(at, SHARD_BYTES):
            own = batch.slice(a, b - a)
            texts = [raw[i:j].tobytes() for i, j in zip(at[a:b], at[a + 1 : b + 1])]
            found = _shard(texts, phrases, own["spans"].to_pylist(), own["items"].to_pylist())
            text = pa.nulls(b - a, pa.string()) if last else own["text"]
            yield pa.RecordBatch.from_arrays([own["doc_id"], text, *map(pa.array, found, types)], names)


def phrase_blocks(benchmark: DataFrame, most: int = BENCHMARK_BYTES) -> Iterator[Phrases]:
    """The phrases of ``benchmark`` (item_id, text) in blocks of about ``most`` bytes of text, at least one."""
    texts = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.collect_set(F.col("item_id").cast("string")).alias("names"))
    total = texts.agg(F.sum(F.octet_length("text") + F.size("names") * 8)).first()[0] or 0
    blocks = max(1, math.ceil(total / most))
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield Phrases((r.text, r.names) for r in rows)


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, most: int = BENCHMARK_BYTES) -> DataFrame:
    """doc_id, n_words, n_hit, spans and items of every document.

    ``spans`` holds start and end of each run of words inside phrases, one after the other, counted in words from 0;
    ``items`` the ids of the benchmark items found, ascending as text.
    """
    no_spans, no_items = F.array().cast("array<long>"), F.array().cast("array<string>")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", no_spans.alias("spans"), no_items.alias("items"))
    before = None
    for phrases in phrase_blocks(benchmark, most):
        if before:
            found = stored(found.mapInArrow(functools.partial(_searched, phrases=before, last=False), _FOUND), "benchmark_spans")
        before = phrases
    return found.mapInArrow(functools.partial(_searched, phrases=before, last=True), _FOUND).drop("text")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    found = contaminated_spans(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
