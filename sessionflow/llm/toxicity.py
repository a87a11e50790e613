"""Toxicity by a linear classifier over character n-grams with naive Bayes scaling.

A feature says whether a hashed n-gram occurs in a text. It is scaled by its log-count ratio:
how much likelier toxic texts hold it than others. A logistic regression over the scaled features
with the strongest evidence gives the probability.

The classifier learns from at most about ``sample`` labelled documents, chosen by a hash of the id. Every
text is scored whole.

Defined results: null and empty texts get the probability of a text without features; without labels of both kinds
every text scores 0; repeated labels of a document count as often as they occur. Extra columns are
ignored by ``score`` and kept by ``without_toxic``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, fresh, map_batches, stored
from sessionflow.sources.tables import read_table

SAMPLE_DOCUMENTS = 8_000
THRESHOLD = 0.3
LENGTHS = (4, 5, 6)
HASH_BITS = 20
FEATURES = 1_000
# Documents of the sample that must hold an n-gram.
MIN_DOCUMENTS = 5
PENALTY = 1e-3
STEPS = 300
# Texts are read in stretches of so many characters.
STRETCH = 1 << 20


@dataclass
class Model:
    """``feature`` numbers the hashed n-grams from 1 (0: none); ``weight`` and ``bias`` are the regression's."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float


def grams(text: str):
    """Hashes of the text's n-grams, stretch by stretch, repeats included."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(code), STRETCH):
        part = code[start : start + STRETCH + max(LENGTHS) - 1]
        h = np.zeros(len(part), np.uint32)
        for k in range(max(LENGTHS)):
            if len(part) <= k:
                break
            h = h[: len(part) - k] * np.uint32(0x01000193) + part[k:]
            if k + 1 in LENGTHS:
                yield ((h ^ h >> 15) * np.uint32(0x9E3779B1) + np.uint32(k)) >> (32 - HASH_BITS)


def _distinct(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate([*grams(text or ""), np.zeros(0, np.uint32)]))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of a partition, how many other and how many toxic texts hold it."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            counts[toxic, _distinct(text.as_py())] += 1
    gram = np.flatnonzero(counts.any(0)).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, *counts[:, gram])], ["gram", "other", "toxic"])


def _held(batch: pa.RecordBatch, feature: np.ndarray) -> pa.RecordBatch:
    sets = [np.setdiff1d(feature[_distinct(t.as_py())], [0]) for t in batch["text"]]
    return pa.RecordBatch.from_arrays([batch["toxic"], pa.array(sets, pa.list_(pa.int16()))], ["toxic", "held"])


def choose(gram: np.ndarray, no: np.ndarray, yes: np.ndarray, n_no: int, n_yes: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features with the strongest evidence, and their log-count ratios."""
    size = 1 << HASH_BITS
    ratio = np.log((yes + 1) / (yes.sum() + size)) - np.log((no + 1) / (no.sum() + size))
    # Evidence: how far apart the two shares of texts are, in standard errors.
    both = (no + yes) / (n_no + n_yes)
    gap = np.abs(yes / n_yes - no / n_no) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n_no + 1 / n_yes))
    chosen = np.lexsort((gram, -gap))[:FEATURES]
    feature = np.zeros(size, np.int16)
    feature[gram[chosen]] = np.arange(1, len(chosen) + 1)
    return feature, ratio[chosen]


def fit(toxic: np.ndarray, sets: list[np.ndarray], feature: np.ndarray, ratio: np.ndarray) -> Model:
    """The classifier from labels and the features that each text holds."""
    x = np.zeros((len(sets), len(ratio) + 1), np.float32)
    for row, s in zip(x, sets):
        row[s] = 1
    x = x[:, 1:] * ratio.astype(np.float32)
    # Accelerated gradient steps on the penalised logistic loss.
    weight = ahead = np.zeros(len(ratio))
    bias = bias_ahead = float(np.log(toxic.mean() / (1 - toxic.mean())))
    vector = np.ones(len(ratio), np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        vector = x.T @ (x @ vector)
        vector /= max(np.linalg.norm(vector), 1e-9)
    rate = 1 / (0.25 * (np.linalg.norm(x @ vector) ** 2 / len(x) + 1) + PENALTY)
    for i in range(STEPS):
        wrong = 1 / (1 + np.exp(-(x @ ahead.astype(np.float32) + bias_ahead))) - toxic
        new, new_bias = ahead - rate * (x.T @ wrong / len(x) + PENALTY * ahead), bias_ahead - rate * float(wrong.mean())
        pull = i / (i + 3)
        ahead, bias_ahead = new + pull * (new - weight), new_bias + pull * (new_bias - bias)
        weight, bias = new, new_bias
    return Model(feature, np.concatenate([[0], weight * ratio]), bias)


def probability(text: str, model: Model) -> float:
    held = np.zeros(len(model.weight), bool)
    for h in grams(text):
        held[model.feature[h]] = True
    return float(1 / (1 + np.exp(-(model.weight[held].sum() + model.bias))))


def train(labelled: DataFrame, docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model | None:
    """The classifier from ``labelled`` (doc_id, toxic) and the texts of ``docs``; None without both labels."""
    labelled = labelled.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample's bound allows the broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("toxic", "text")
    texts = stored(texts, "labelled_sample")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    counts = texts.mapInArrow(_counted, "gram int, other int, toxic int").groupBy("gram")
    counts = counts.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(F.col("other") + F.col("toxic") >= MIN_DOCUMENTS)
    feature, ratio = choose(*(c.to_numpy() for c in counts.toArrow().columns), sizes[0], sizes[1])
    rows = map_batches(texts, _held, "toxic int, held array<short>", feature=feature).toArrow()
    return fit(rows["toxic"].to_numpy(), [s.values.to_numpy() for s in rows["held"]], feature, ratio)


def _scored(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    scores = [probability(t.as_py() or "", model) for t in batch["text"]]
    return batch.drop_columns("text").append_column("score", pa.array(scores, pa.float64()))


def score(docs: DataFrame, model: Model | None, *keep: Column) -> DataFrame:
    """``keep``, and the ``score`` of each text: the probability that it is toxic."""
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    rows = docs.select(*keep, "text")
    kept = "".join(f"`{n}` {t}, " for n, t in rows.dtypes[:-1])
    return map_batches(rows, _scored, f"{kept}score double", model=model)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; ``labels`` has doc_id and toxic."""
    whole = fresh(docs, "whole")
    rows = score(docs, train(labels, docs), F.struct(*docs.columns).alias(whole))
    return rows.where(F.col("score") < threshold).select(f"{whole}.*")


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a quarter of the documents is held out from training."""
    docs, labels = documents(spark, base_dir), read_table(spark, base_dir, "labels")

    def held_out(docs_or_labels: DataFrame) -> Column:
        return F.crc32(docs_or_labels.doc_id.cast("string").cast("binary")) % 4 == 2

    model = train(labels.where(~held_out(labels)), docs)
    scored = score(docs, model, F.col("doc_id"), held_out(docs).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
