"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from sessionflow.llm import codes, trie

ROWS = "vec_id long, embedding array<double>, label int"


def _brute(rows):
    """Codes, errors and codebooks of (id, vector, label) in plain Python."""
    kept = [(i, [math.floor(4096 * x) for x in v], lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    w = len(kept[0][1]) // 8
    books = [[list(v[p * w : p * w + w]) for _, v, _ in sorted(kept)[:16]] for p in range(8)]

    def assign(v, p):
        own = v[p * w : p * w + w]
        return min((sum((a - b) ** 2 for a, b in zip(own, e)), i) for i, e in enumerate(books[p]))

    for _ in range(6):
        picks = [[assign(v, p)[1] for _, v, _ in kept] for p in range(8)]
        for p in range(8):
            for e in range(len(books[p])):
                own = [v[p * w : p * w + w] for (_, v, _), i in zip(kept, picks[p]) if i == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    out = []
    for i, v, lab in kept:
        found = [assign(v, p) for p in range(8)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), lab))
    text = ",".join(str(c) for book in books for e in book for c in e)
    return out, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_a_plain_version(spark):
    r = np.random.default_rng(5)
    rows = [(i, np.round(r.normal(size=16), 2).tolist(), [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(50)]
    odd = [(900, None, 1), (901, [None, *[1.0] * 15], 1), (902, [float("inf")] * 16, 1), (903, [1.0], 1), (None, [1.0] * 16, 1)]
    df = spark.createDataFrame(rows + odd, ROWS).withColumn("error", F.lit("x"))
    want, sha = _brute(rows)
    by_label = {lab: sum(e for _, _, e, own in want if own == lab) for lab in (None, 1, 2)}
    got = codes.compress(df).collect()
    assert {r.codebooks_sha256 for r in got} == {sha}
    assert sorted((i, c, e, by_label[lab]) for i, c, e, lab in want) == sorted((r.vec_id, r.code, r.error, r.label_error) for r in got)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(5, [0.5] * 9, None), (5, [0.5] * 9, None), (6, [0.1] * 9, 1)], ROWS)
    got = codes.compress(df).collect()
    assert [r.error for r in got] == [0, 0, 0] and len({r.code for r in got}) == 2
    assert codes.compress(df.limit(0)).count() == 0


def test_walk_in_small_blocks_finds_the_nearest_entries(monkeypatch):
    r = np.random.default_rng(6)
    given, entries = r.integers(-3, 4, (2000, 5)), r.integers(-3, 4, (7, 5))
    distances = ((given[:, None] - entries) ** 2).sum(2)
    for block in (1, 10, 300, 5000):
        monkeypatch.setattr(trie, "BLOCK", block)
        own = trie.Trie(given)
        best, distance = own.nearest(entries)
        assert (best[own.places] == distances.argmin(1)).all() and (distance[own.places] == distances.min(1)).all()
        total, n = own.sums(entries)
        assert (n == np.bincount(distances.argmin(1), minlength=7)).all() and (total.sum(0) == given.sum(0)).all()
