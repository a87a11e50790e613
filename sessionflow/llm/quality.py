"""Quality rules under weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains. No rule is trusted
in advance: expectation-maximisation over all texts estimates how often each rule votes
which way on good and on bad texts, and from that follows the probability that a text is
good, given all its votes. It replaces the demand that every rule must pass.

Texts that fail the base limits (under 50 words, or more than half of the words in repeated three-word
windows) are rejected, and take no part in the estimate. The estimate needs only
how many texts have which votes, at most 3 ** 8 numbers.

Defined results: null text has no words and is rejected; equal texts get equal verdicts; an empty table
gives no rows. Extra columns are ignored by ``rated`` and kept by ``good_documents``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, fresh, map_batches, stored
from sessionflow.llm.stopwords import STOP_BYTES

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ROUNDS = 100

_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    inside = bytearray(len(words))
    for i, w in enumerate(windows):
        j = first.setdefault(w, i)
        if j != i:
            inside[i : i + 3] = inside[j : j + 3] = b"\1\1\1"
    return sum(inside)


def measure(text: str) -> dict[str, int]:
    """What the rules look at."""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.split(None, 1)]
    upper, lower = (len(raw) - len(raw.translate(None, x)) for x in (_UPPER, _LOWER))
    # Other letters add a byte or more each, so most texts need no look at every character.
    other = len(raw) - len(text) > upper + lower and sum(c.isalpha() and not c.isascii() for c in text) > upper + lower
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACE)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated(words),
        "lines": len(lines),
        "upper": upper,
        "lower": lower,
        "other_script": other,
        "bare": len(words) - len(raw.translate(None, _PUNCTUATION).split()),
        "stops": sum(map(STOP_BYTES.__contains__, raw.lower().split())),
    }


# Each rule: a value, good up to the first limit, bad from the second on, no vote between them or without a value.
# The last two know Latin script only, and have no value for texts in another.
Rule = tuple[str, Callable[[dict], float], float, float]
RULES: tuple[Rule, ...] = (
    ("symbols", lambda m: m["n_symbols"] / m["n_words"], 0.02, 0.2),
    ("word_length", lambda m: abs(m["word_chars"] / m["n_words"] - 6), 2.5, 5),
    ("repeated_lines", lambda m: m["n_dup_lines"] / max(m["lines"], 1), 0.05, 0.3),
    ("repeated_words", lambda m: m["n_repeat_words"] / m["n_words"], 0.1, 0.3),
    ("capitals", lambda m: m["upper"] / max(m["upper"] + m["lower"], 1), 0.15, 0.4),
    ("bare_punctuation", lambda m: m["bare"] / m["n_words"], 0.03, 0.15),
    ("few_stop_words", lambda m: math.nan if m["other_script"] else -m["stops"] / m["n_words"], -0.1, -0.03),
    ("no_lower_case", lambda m: math.nan if m["other_script"] else -m["lower"] / max(m["word_chars"], 1), -0.6, -0.4),
)


def votes(m: dict) -> int:
    """The rules' votes as digits to base 3: 0 no vote, 1 good, 2 bad."""
    out = 0
    for _, value, good, bad in RULES:
        v = value(m)
        out = out * 3 + (1 if v <= good else 2 if v >= bad else 0)
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes (see ``votes``)."""
    vote = np.stack([patterns // 3**k % 3 for k in range(len(RULES))], 1)
    bad = (vote == 2).sum(1)
    good = np.where(bad == 0, 0.95, np.where(bad == 1, 0.5, 0.05))
    total = counts.sum()
    for _ in range(ROUNDS):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            share = np.stack([[weight[vote[:, k] == v].sum() + 1 for v in range(3)] for k in range(len(RULES))])
            share = np.log(share / share.sum(1, keepdims=True))
            logs.append(np.log((weight.sum() + 1) / (total + 2)) + share[np.arange(len(RULES)), vote].sum(1))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -700, 700)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return new


def _measured(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [measure(t.as_py() or "") for t in batch["text"]]
    out = batch.drop_columns("text")
    for name in MEASURES:
        out = out.append_column(name, pa.array([m[name] for m in found], pa.int64()))
    failed = [m["n_words"] < MIN_WORDS or 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"] for m in found]
    cast = [None if f else votes(m) for f, m in zip(failed, found)]
    return out.append_column("base_failed", pa.array(failed)).append_column("votes", pa.array(cast, pa.int32()))


def measured(docs: DataFrame, *keep: Column) -> DataFrame:
    """``keep``, the measures, base_failed, and the votes (null if it failed)."""
    rows = docs.select(*keep, "text")
    kept = "".join(f"`{n}` {t}, " for n, t in rows.dtypes[:-1])
    return map_batches(rows, _measured, kept + "".join(f"{m} long, " for m in MEASURES) + "base_failed boolean, votes int")


def _probabilities(cast: DataFrame) -> DataFrame:
    """``pattern`` and ``quality`` for every pattern of votes that occurs."""
    rows = cast.where("votes is not null").groupBy("votes").count().collect()
    patterns = np.array([r.votes for r in rows], np.int64)
    good = estimate(patterns, np.array([r["count"] for r in rows], float)) if rows else []
    return cast.sparkSession.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good)], "pattern int, quality double")


def _judged(rows: DataFrame, probabilities: DataFrame) -> DataFrame:
    judged = rows.join(F.broadcast(probabilities), F.col("votes") == F.col("pattern"), "left").drop("votes", "pattern")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= 0.5))


def rated(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the measures, base_failed, quality (a probability), kept."""
    rows = stored(measured(docs, F.col("doc_id")), "quality_votes")
    return _judged(rows, _probabilities(rows))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept. Texts are read twice and not shuffled."""
    whole = fresh(docs, "whole")
    probabilities = _probabilities(measured(docs))
    rows = measured(docs, F.struct(*docs.columns).alias(whole))
    return _judged(rows, probabilities).where("kept").select(f"{whole}.*")


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure and judge every document."""
    return rated(documents(spark, base_dir))
