"""Phrases whose words belong together, by language.

A phrase of two to four words is scored by how often it occurs beside how often its two parts do. All counts are
exact. Only frequent words can be part of a frequent phrase, and only frequent pairs of a longer one, so words are
counted first, then pairs, then longer phrases. A word's number is its 32-bit checksum, so tasks need no dictionary, however
many words there are. A phrase is its words' numbers side by side, counted in quotient filters (``quotient``)
that tasks build for their documents and merge slice by slice. The few frequent words whose checksum another word of the
corpus shares have no number; phrases with them are counted as text.

Defined results: null text is empty, null language ``und``; repeated documents each count; an empty table, or one without
frequent phrases, gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.sizing import broadcast_if_small
from sessionflow.llm import quotient
from sessionflow.llm.common import documents, groups_of_bytes, stored, text_bytes

LEAST, LONGEST, TOP = 30, 4, 2000
# Text taken at once, keys counted at once, distinct entries a task holds before it hands them on, and entries of a slice.
TEXT_BYTES, KEYS, ENTRIES, SLICE_ENTRIES = 8 << 20, 4 << 20, 4 << 20, 4 << 20
# Size of the filters that tell which words and pairs may be frequent, and which words have no number. They never
# deny one that is; the few that they add are counted right all the same.
FILTER_BITS = 25

# A to Z count as a to z; a phrase never reaches over any of these marks, which all become a full stop.
_PLAIN = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_STOP = b"."
_STOP_SUM = zlib.crc32(_STOP)
_HALF = np.uint64(32)


def _tokens(texts: Iterable[bytes]) -> list[bytes]:
    """Words in order, with a full stop wherever no phrase may go on."""
    return _STOP.join([*texts, b""]).translate(_PLAIN).replace(_STOP, b" . ").split()


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of some documents of one language at a time."""
    for batch in batches:
        raw, at = text_bytes(batch["text"])
        for a, b in groups_of_bytes(at, TEXT_BYTES):
            texts: dict[str, list[bytes]] = {}
            for lang, i, j in zip(batch["lang"].slice(a, b - a).to_pylist(), at[a:b], at[a + 1 : b + 1]):
                texts.setdefault(lang, []).append(raw[i:j].tobytes())
            for lang, own in texts.items():
                yield lang, _tokens(own)


def _counts(rows: dict[str, Counter]) -> pa.RecordBatch:
    langs = [lang for lang, own in rows.items() for _ in own]
    phrases = pa.array([p for own in rows.values() for p in own], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), phrases, pa.array([n for own in rows.values() for n in own.values()], pa.int64())],
        ["lang", "phrase", "f"],
    )


def _added(parts: Iterable[tuple[str, Iterable[bytes]]], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Counts by language, handed on whenever ``most`` different ones are held."""
    held: dict[str, Counter] = {}
    for lang, own in parts:
        held.setdefault(lang, Counter()).update(own)
        if sum(map(len, held.values())) >= most:
            yield _counts(held)
            held = {}
    yield _counts(held)


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _added((lang, filter(_STOP.__ne__, tokens)) for lang, tokens in _by_language(batches))


def _holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 6] >> (at & 63) & 1).astype(bool)


class Numbers:
    """Word numbers. ``frequent`` and ``shared`` hold a bit for each checksum's last bits."""

    def __init__(self, frequent: np.ndarray, shared: np.ndarray):
        self.frequent, self.shared = frequent, shared

    def of(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers, 0 for stops and for words that are rare or have none; and which words may be frequent without a number."""
        sums = np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens))
        place = sums & (1 << FILTER_BITS) - 1
        good = _holds(self.frequent, place) & (sums != _STOP_SUM)
        shared = good & _holds(self.shared, place)
        return np.where(good & ~shared, sums, 0).astype(np.uint64), shared


def _keys(ids: np.ndarray, sizes: tuple[int, ...], pairs: np.ndarray | None) -> np.ndarray:
    """Keys of all phrases of the given sizes; with ``pairs`` only of those whose neighbours may be frequent pairs."""
    both = ids[:-1] << _HALF | ids[1:]
    good = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is None:
        return both[good][:, None]
    good = np.flatnonzero(good)
    good = good[_holds(pairs, (quotient.spread(both[good]) >> np.uint64(64 - FILTER_BITS)).astype(np.int64))]
    linked = np.zeros(len(ids) + LONGEST, bool)
    linked[good] = True
    found = []
    for size in sizes:
        at = good[np.logical_and.reduce([linked[good + i] for i in range(size - 1)])]
        rest = ids[at + 2] << _HALF
        found.append(np.stack([both[at], rest | ids[at + 3] if size > 3 else rest], 1))
    return np.concatenate(found)


_SLICE = "lang string, slice int, runs binary, remainders binary, counts binary, large binary"


def _filters(
    batches: Iterable[pa.RecordBatch], numbers: Numbers, sizes: tuple[int, ...], pairs: np.ndarray | None, slice_bits: int
) -> Iterator[pa.RecordBatch]:
    """Quotient filters of a task's phrases, in slices."""
    names = [f.split()[0] for f in _SLICE.split(", ")]
    types = [pa.string(), pa.int32(), *[pa.binary()] * 4]
    waiting: dict[str, list[np.ndarray]] = {}
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def count() -> None:
        for lang, keys in waiting.items():
            new = quotient.counted(np.concatenate(keys))
            held[lang] = [quotient.merged([*held.get(lang, []), new])]
        waiting.clear()

    def handed_on() -> Iterator[pa.RecordBatch]:
        for lang, (own,) in held.items():
            if rows := [(lang, *s) for s in quotient.packed(*own, slice_bits)]:
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
        held.clear()

    for lang, tokens in _by_language(batches):
        waiting.setdefault(lang, []).append(_keys(numbers.of(tokens)[0], sizes, pairs))
        if sum(len(k) for own in waiting.values() for k in own) >= KEYS:
            count()
        if sum(len(keys) for own in held.values() for keys, _ in own) >= ENTRIES:
            yield from handed_on()
    count()
    yield from handed_on()


def _frequent(table: pa.Table, columns: int, slice_bits: int, least: int) -> pa.Table:
    """Frequent phrases of one slice, merged from the filters of all tasks; ``place`` is the first mixed number."""
    rows = zip(*(table[c].to_pylist() for c in ("slice", "runs", "remainders", "counts", "large")))
    keys, counts = quotient.merged(quotient.unpacked(*row, slice_bits, columns) for row in rows)
    keys, counts = keys[counts >= least], counts[counts >= least]
    own = quotient.unmixed(keys)
    ids = [half for c in own.T for half in (c >> _HALF, c & np.uint64(0xFFFFFFFF))]
    ids += [np.zeros(len(own), np.uint64)] * (LONGEST - len(ids))
    lang = pa.array([table["lang"][0].as_py()] * len(keys), pa.string())
    named = {f"w{i}": w.astype(np.int64) for i, w in enumerate(ids)}
    return pa.table({"lang": lang, **named, "f": counts, "place": np.ascontiguousarray(keys[:, 0]).view(np.int64)})


def _bits(places: DataFrame) -> np.ndarray:
    """A bit for every number in ``place``, which is below 2 ** FILTER_BITS; at most one row for 64 bits comes back."""
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")
    )
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for r in words.collect():
        out[r.word] = r.bits
    return out


def _spelled(batches: Iterable[pa.RecordBatch], numbers: Numbers) -> Iterator[pa.RecordBatch]:
    """Counts of phrases that hold a word which may be frequent but has no number."""

    def phrases(tokens: list[bytes]) -> Iterator[bytes]:
        ids, shared = numbers.of(tokens)
        good = shared | (ids > 0)
        for size in range(2, LONGEST + 1):
            n = max(0, len(tokens) - size + 1)
            whole = np.logical_and.reduce([good[i : i + n] for i in range(size)])
            some = np.logical_or.reduce([shared[i : i + n] for i in range(size)])
            for i in np.flatnonzero(whole & some).tolist():
                yield b" ".join(tokens[i : i + size])

    return _added((lang, phrases(tokens)) for lang, tokens in _by_language(batches))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``f`` of all phrases of one to four words that occur ``least`` times; and ``n`` by language."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = "lang string, phrase string, f long"
    words = stored(docs.mapInArrow(_words, counts).groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "word_counts")
    sizes = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "language_sizes")
    frequent = words.where(F.col("f") >= least)

    # Numbers stand for one word each: those that also stand for another, frequent or not, are shared.
    by_sum = words.groupBy(F.crc32(F.col("phrase").cast("binary")).alias("id")).agg(
        F.max("f").alias("f"), F.min("phrase").alias("word"), (F.min("phrase") != F.max("phrase")).alias("shared")
    )
    by_sum = stored(by_sum.where(F.col("f") >= least), "word_numbers")
    place = (F.col("id") % (1 << FILTER_BITS)).alias("place")
    nothing = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("place"))
    numbers = Numbers(_bits(by_sum.select(place)), _bits(by_sum.where("shared").select(place).union(nothing)))

    total = sizes.agg(F.sum("n")).first()[0] or 0
    slice_bits = max(0, math.ceil(math.log2(max(1, total * (LONGEST - 1) / SLICE_ENTRIES))))
    spelling = broadcast_if_small(by_sum.select("id", "word"))

    def counted(lengths: tuple[int, ...], pairs: np.ndarray | None) -> DataFrame:
        columns = 1 if pairs is None else 2
        make = functools.partial(_filters, numbers=numbers, sizes=lengths, pairs=pairs, slice_bits=slice_bits)
        slices = docs.mapInArrow(make, _SLICE).groupBy("lang", "slice")
        ids = ", ".join(f"w{i} long" for i in range(LONGEST))
        return stored(
            slices.applyInArrow(lambda rows: _frequent(rows, columns, slice_bits, least), f"lang string, {ids}, f long, place long"),
            "phrase_counts",
        )

    two = counted((2,), None)
    pairs = _bits(two.select(F.shiftrightunsigned("place", 64 - FILTER_BITS).alias("place")))
    phrases = two.union(counted(tuple(range(3, LONGEST + 1)), pairs))
    for i in range(LONGEST):
        phrases = phrases.join(spelling.withColumnsRenamed({"id": f"w{i}", "word": f"word{i}"}), f"w{i}", "left")
    phrases = phrases.select("lang", F.concat_ws(" ", *[f"word{i}" for i in range(LONGEST)]).alias("phrase"), "f")
    spelled = docs.mapInArrow(functools.partial(_spelled, numbers=numbers), counts)
    spelled = spelled.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return stored(frequent.union(phrases).union(spelled), "frequent_phrases"), sizes


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's ``top`` phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its parts where they score lowest, ``n`` all words. Phrases that mostly
    occur inside a longer frequent one are left out.
    """
    known, sizes = frequent_phrases(docs, least)
    candidates = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))

    longer = candidates.where("size > 2").withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
    around = longer.groupBy("lang", _part(F.col("at"), F.col("part_size")).alias("phrase")).agg(F.max("f").alias("around"))
    mostly_inside = F.expr("CAST(around AS DECIMAL(19, 0)) * 100 >= CAST(a AS DECIMAL(19, 0)) * 80")
    own = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | ~mostly_inside)
    own = own.select("lang", "phrase", "a", "c.l", "c.r", "c.score")

    # One language may hold nearly all phrases, so the best of many parts come before the best of all.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(documents(spark, base_dir))
