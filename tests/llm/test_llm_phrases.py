"""Operators that look for phrases in whole texts, against plain searches."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import collocations, quotient
from sessionflow.llm import decontamination as dec
from sessionflow.llm.fmindex import FMIndex, sorted_suffixes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize("size, most", [(1, 1), (60, 2), (400, 3), (3000, 40)])
def test_index_finds_every_occurrence(size, most):
    r = np.random.default_rng(size)
    text = r.integers(0, most + 1, size)
    text[size // 2 : size // 2 * 2] = text[: size // 2]
    text[-1] = 0
    phrases = np.zeros((60, 5), np.int64)
    for p in phrases:
        n = r.integers(1, 6)
        p[5 - n :] = r.integers(1, most + 1, n)
    index = FMIndex(text, most)
    for p, low, high in zip(phrases, *index.search(phrases)):
        p = p[p > 0]
        want = [i for i in range(size - len(p) + 1) if (text[i : i + len(p)] == p).all()]
        assert sorted(index.locate(np.arange(low, high))) == want
    assert sorted(sorted_suffixes(text)) == list(range(size))


def test_frequent_phrases_are_looked_up_in_parts(monkeypatch):
    phrases = dec.Phrases([("a", ["1"]), ("b a", ["2"])])
    ids, _ = phrases.numbered([b"a b a a", b"c a", b"b", b"a a"])
    def found():
        return sorted((int(i), int(at)) for part in dec.occurrences(ids, phrases) for i, at in zip(*part))
    want = found()
    monkeypatch.setattr(dec, "OCCURRENCES", 2)
    assert found() == want and len(want) == 7 and len(list(dec.occurrences(ids, phrases))) > 2


@pytest.mark.parametrize("most", [1 << 20, 60])
def test_spans_equal_a_plain_search(spark, most):
    r = np.random.default_rng(7)
    def some(n, k=30):
        return " ".join(f"w{i}" for i in r.integers(0, k, n))
    items = [(i, some(n)) for i, n in enumerate([12, 30, 10, 9, 3, 25])] + [(6, "Été, W1!"), (7, None), (8, " .,"), (6, "w2 w2 w2"), (10, some(12))]
    items.append((11, items[-1][1]))
    docs = [(i, f"{some(20)} {items[i % 6][1].upper()}; {some(5)}") for i in range(40)]
    docs += [(100, None), (101, ""), (102, "x " * 3000 + items[0][1]), (103, "w2 w2 w2 w2"), (103, "Été w1"), (104, items[10][1]), (105, items[0][1][:-3])]
    want = []
    for name, text in docs:
        own, hit, found = WORD.findall(_lower(text)), set(), set()
        for item, phrase in items:
            ws = WORD.findall(_lower(phrase))
            for w in [ws[i : i + 10] for i in range(max(1, len(ws) - 9))] if ws else []:
                for at in range(len(own) - len(w) + 1):
                    if own[at : at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        found.add(str(item))
        want.append((name, len(own), len(hit), sorted(found), sorted(hit)))
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("names", F.lit(1))
    got = dec.contaminated_spans(docs, bench, most).collect()
    rows = [(g.doc_id, g.n_words, g.n_hit, g.items, [i for a, b in zip(g.spans[::2], g.spans[1::2]) for i in range(a, b)]) for g in got]
    assert sorted(rows) == sorted(want)
    assert dec.contaminated_spans(docs.limit(0), bench).count() == 0
    assert {r.n_hit for r in dec.contaminated_spans(docs, bench.limit(0)).collect()} == {0}


def test_filters_give_back_all_keys():
    r = np.random.default_rng(8)
    keys = np.concatenate([r.integers(0, 1 << 64, 3000, np.uint64), np.repeat(r.integers(0, 1 << 64, 5, np.uint64), [1, 2, 254, 255, 900])])
    for bits, columns in ((0, 1), (3, 1), (9, 1), (0, 2), (6, 2)):
        own = np.stack([keys, keys % np.uint64(3)], 1)[:, :columns]
        assert (quotient.unmixed(quotient.mixed(own)) == own).all()
        halves = [quotient.counted(k) for k in (own[::2], own[1::2])]
        slices = [quotient.unpacked(*s, bits, columns) for half in halves for s in quotient.packed(*half, bits)]
        found, counts = quotient.merged(slices)
        assert dict(zip(map(tuple, quotient.unmixed(found).tolist()), counts.tolist())) == Counter(map(tuple, own.tolist()))


def _plain_collocations(docs, least, top):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", _lower(text)):
            ws = re.findall("[^ \t]+", piece)
            n[lang] += len(ws)
            f.update((lang, tuple(ws[i : i + k])) for k in range(1, 5) for i in range(len(ws) - k + 1))
    out = {}
    frequent = [(lang, p, a) for (lang, p), a in f.items() if len(p) > 1 and a >= least]
    for lang, p, a in frequent:
        inside = [b for other, q, b in frequent if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return [
        (lang, i, p.decode(), -a, left, right, n[lang], -score)
        for lang, own in out.items()
        for i, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)
    ]


def test_collocations_equal_a_plain_count(spark):
    r = np.random.default_rng(9)
    # The checksums of "plumless" and "buckeroo" are equal.
    words = ["New", "york", "the", "été", "a-b", "\x00", "x\x1cy", "plumless", "z" * 100]
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    docs = []
    for i in range(150):
        text = "".join(words[w] + [" ", "  ", "\t", ". ", "\n"][int(s)] for w, s in zip(r.integers(0, 9, 30), r.choice(5, 30, p=[0.7, 0.1, 0.1, 0.05, 0.05])))
        docs.append((text + " new York of the été", [None, "en", "und"][i % 3]))
    docs += [("buckeroo new york the", "en"), (None, "en"), ("", None), ("new york " * 5000, "en"), ("only once here", "xx")]
    df = spark.createDataFrame(docs, "text string, lang string").withColumn("phrase", F.lit(1))
    got = collocations.collocations(df, least=6, top=40)
    assert sorted(map(tuple, got.collect())) == sorted(_plain_collocations(docs, 6, 40))
    assert collocations.collocations(df.limit(0)).count() == 0
