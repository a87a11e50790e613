"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: for a context of up to four bytes, how often each
byte followed. A byte that never followed a context is coded as an escape and then in the next
shorter context. With the counts frozen after training, a text has an exact code length
in every language, and the shortest wins.

The trees of all languages share their nodes, so one walk along a text prices it in
all of them. How deep the walk goes varies: rare contexts are not kept.

The trees learn from at most about ``sample`` documents of each language, chosen by a hash of
the id. Their contexts are counted on the executors, and the driver receives the counts. Every text is scored whole.

Defined results: a text that is null or has no letter is ``und`` with score 0, as is every text if
nothing is labelled; equal code lengths go to the first language by name. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, groups_of_bytes, has_letter, map_batches, text_bytes

UNKNOWN = "und"
ORDER = 4
# Most documents that a language's tree learns from, and most contexts kept over all trees.
SAMPLE_DOCUMENTS = 500
CONTEXTS = 8_000
# Texts are priced in stretches of about so many bytes.
STRETCH = 1 << 20
_START = np.full(ORDER, 10, np.uint8)  # a text begins as after empty lines


@dataclass
class Trees:
    """Frozen context trees.

    ``symbol`` numbers the bytes. ``step`` leads from a node, by the byte before its context, to the
    longer context; where there is none, to the node's end state, which has no way on. ``bits``
    holds the code length of each symbol after each node in every language.
    """

    languages: list[str]
    symbol: np.ndarray
    step: np.ndarray
    bits: np.ndarray


def _contexts(data: np.ndarray) -> np.ndarray:
    """Each byte after the first four and the four before it, as one number: the nearest lowest, the byte itself on top."""
    padded = data.astype(np.int64)
    out = padded[ORDER:] << 8 * ORDER
    for k in range(ORDER):
        out |= padded[ORDER - 1 - k : len(padded) - 1 - k] << 8 * k
    return out


def _counts(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts of a text and how often each occurs, stretch by stretch."""
    padded = np.concatenate([_START, np.frombuffer(text, np.uint8)])
    for s in range(0, len(text), STRETCH):
        yield np.unique(_contexts(padded[s : s + STRETCH + ORDER]), return_counts=True)


def learn(samples: dict[str, list[bytes]], contexts: int = CONTEXTS) -> Trees:
    """Trees from sample texts of each language."""
    found = {x: [c for t in texts for c in _counts(t)] for x, texts in samples.items()}
    return grow({x: (np.concatenate([g for g, _ in c]), np.concatenate([n for _, n in c])) for x, c in found.items()}, contexts)


def grow(counted: dict[str, tuple[np.ndarray, np.ndarray]], contexts: int = CONTEXTS) -> Trees:
    """Trees from the contexts of each language and how often each occurs."""
    languages = sorted(counted)
    grams = [counted[x] for x in languages]
    bytes_seen = np.unique(np.concatenate([g >> 8 * ORDER for g, _ in grams]))
    symbol = np.zeros(256, np.int64)  # 0: a byte never seen
    symbol[bytes_seen] = np.arange(1, len(bytes_seen) + 1)
    width, n = len(bytes_seen) + 1, len(languages)

    # The contexts seen most, each with all its shorter forms.
    kept: list[np.ndarray] = [np.zeros(1, np.int64)]
    seen = [np.unique(np.concatenate([g & ((1 << 8 * k) - 1) for g, _ in grams]), return_inverse=True) for k in range(1, ORDER + 1)]
    weight = np.concatenate([c for _, c in grams])
    totals = [np.bincount(inverse, weight) for _, inverse in seen]
    least = np.sort(np.concatenate(totals))[::-1][: contexts + 1][-1]
    for (names, _), total in zip(seen, totals):
        kept.append(names[total > max(least, 1)])

    first = np.cumsum([0, *map(len, kept)])
    size = int(first[-1])
    step = np.repeat(np.arange(size, 2 * size, dtype=np.int32)[None], 2, 0).reshape(-1, 1).repeat(width, 1)
    bits = np.zeros((size, width, n), np.float32)
    parent_bits = np.full((1, width, n), np.log2(256.0))
    for k, names in enumerate(kept):
        node = first[k] + np.arange(len(names))
        if k:
            parent = first[k - 1] + np.searchsorted(kept[k - 1], names & ((1 << 8 * (k - 1)) - 1))
            step[parent, symbol[names >> 8 * (k - 1)]] = node
            parent_bits = bits[parent]
        for i, (g, c) in enumerate(grams):
            context = g & ((1 << 8 * k) - 1)
            at = np.minimum(np.searchsorted(names, context), max(len(names) - 1, 0))
            own = names[at] == context if len(names) else np.zeros(len(g), bool)
            counts = np.bincount(at[own] * width + symbol[g[own] >> 8 * ORDER], c[own], len(names) * width).reshape(-1, width)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                coded = np.log2(total + kinds) - np.log2(counts)
                escaped = np.log2(total + kinds) - np.log2(kinds) + parent_bits[:, :, i]
            bits[node, :, i] = np.where(total == 0, parent_bits[:, :, i], np.where(counts > 0, coded, escaped))
    return Trees(languages, symbol, step, bits)


def _priced(trees: Trees, data: np.ndarray) -> np.ndarray:
    """Bits of each byte after the first four, in every language."""
    symbols = trees.symbol[data]
    width, size = trees.step.shape[1], len(trees.bits)
    flat, node = trees.step.ravel(), np.zeros(len(data) - ORDER, np.int64)
    for k in range(1, ORDER + 1):
        node = flat[node * width + symbols[ORDER - k : len(data) - k]]
    return trees.bits.reshape(-1, len(trees.languages))[node % size * width + symbols[ORDER:]]


def code_lengths(trees: Trees, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text in every language."""
    out = np.zeros((len(offsets) - 1, len(trees.languages)))
    for a, b in groups_of_bytes(offsets, STRETCH):
        if b - a == 1:
            text = np.concatenate([_START, raw[offsets[a] : offsets[b]]])
            for s in range(0, len(text) - ORDER, STRETCH):
                out[a] += _priced(trees, text[s : s + STRETCH + ORDER]).sum(0, dtype=np.float64)
            continue
        texts = [part for i in range(a, b) for part in (_START, raw[offsets[i] : offsets[i + 1]])]
        ends = np.cumsum([len(t) for t in texts]) - ORDER
        bits = np.concatenate([_priced(trees, np.concatenate(texts)), np.zeros((1, out.shape[1]))])
        sums = np.add.reduceat(bits, ends[:-1], dtype=np.float64)[::2]
        out[a:b] = np.where((np.diff(offsets[a : b + 1]) > 0)[:, None], sums, 0)
    return out


def _scored(batch: pa.RecordBatch, trees: Trees) -> pa.RecordBatch:
    bits = code_lengths(trees, *text_bytes(batch["text"]))
    odds = np.exp2(bits.min(1, keepdims=True) - bits)
    named = batch["letters"].to_numpy(zero_copy_only=False)
    language = np.where(named, np.array(trees.languages, object)[bits.argmin(1)], UNKNOWN)
    score = np.where(named, 1 / odds.sum(1), 0)
    return batch.drop_columns(["text", "letters"]).append_column("language", pa.array(language, pa.string())).append_column("score", pa.array(score))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for gram, n in _counts(text.as_py()):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Trees | None:
    """Trees from ``labelled`` (doc_id, text, lang), or None if no row has a label and a letter."""
    labelled = labelled.where("lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(place < F.element_at(share, F.col("lang"))).where(has_letter(F.col("text")))
    texts = chosen.select("lang", F.lower("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    lang, gram, n = (counted[c].to_numpy() for c in ("lang", "gram", "n"))
    return grow({x: (gram[lang == x], n[lang == x]) for x in set(lang)}) if len(lang) else None


def identify(docs: DataFrame, trees: Trees | None, *keep: Column) -> DataFrame:
    """``keep``, and the ``language`` and ``score`` (0 to 1) of each text."""
    if trees is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    rows = docs.select(*keep, has_letter(F.col("text")).alias("letters"), F.lower("text").alias("text"))
    kept = "".join(f"{n} {t}, " for n, t in rows.drop("letters", "text").dtypes)
    return map_batches(rows, _scored, f"{kept}language string, score double", trees=trees)


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from training."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = train(docs.where(~held_out))
    return identify(docs, trees, F.col("doc_id"), held_out.alias("held_out")).withColumnRenamed("language", "lang_pred")
