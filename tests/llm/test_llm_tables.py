"""Operators over whole tables against brute force and exact round trips, on small made-up rows."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionflow.llm import cutting, golay, mixing, packing, sharding, simhash, topk, warc
from sessionflow.llm.components import components

DOCS = "doc_id long, text string, lang string, source string"


def test_mix_meets_targets(spark):
    r = np.random.default_rng(1)
    rows = [(i, "w " * int(r.integers(0, 60)), None, [None, "a", "b"][i % 3]) for i in range(1500)] + [(9999, None, None, "z")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("x"))
    got = mixing.mix(docs).toPandas()
    assert len(got) == 1501 and (got.taken <= 3 * got["size"]).all()
    for _, g in got[got.source_size > 0].groupby("source_size"):
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 60
    rows = mixing.mixed_documents(docs)
    assert rows.columns == docs.columns and rows.count() == got.copies.sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_share_out_what_is_cut_off():
    assert mixing.targets(np.array([10.0, 90.0]), np.array([9.0, 1.0])).tolist() == [30, 70]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "x" * (i % 50), ["en", None][i % 2], "hot") for i in range(2000)] + [(5000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("slot", F.lit(1))
    got = sharding.shard_documents(docs, shards=5).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 5 and size.max() - size.min() < 0.1 * size.mean()
    for _, g in got.groupby("shard"):
        assert sorted(g.slot) == list(range(len(g)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_equal_texts_share_a_shard(spark):
    docs = spark.createDataFrame([(i, f"text {i % 200:03}", "web", "en") for i in range(1000)], "doc_id long, text string, source string, lang string")
    got = sharding.shard_documents(docs, shards=4).toPandas()
    # Three cuts can each split one group of copies.
    assert (got.groupby("text_crc32").shard.nunique() > 1).sum() <= 3
    assert got.groupby("shard")["size"].sum().between(2_200, 2_300).all()


def test_golay_keys_meet_within_two_bits():
    words = np.arange(1 << 11)  # one word of each coset; keys move with the codewords
    own = golay.keys(words)
    flips = [1 << i | 1 << j for i in range(golay.BITS) for j in range(i, golay.BITS)]
    for flip in flips:
        assert (own[:, :, None] == golay.keys(words ^ flip)[:, None, :]).any((1, 2)).all()


@pytest.mark.parametrize("run_rows", [50_000, 4])
def test_links_connect_what_brute_force_connects(spark, run_rows):
    r = np.random.default_rng(2)
    fps = []
    for centre in r.integers(0, 1 << 63, 40, dtype=np.uint64):
        for _ in range(8):
            fps.append(int(centre ^ np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, int(r.integers(1, 5)), dtype=np.uint64))))
    fps = np.unique(np.array(fps, np.uint64))
    root = {int(x): int(x) for x in fps}
    for a in fps:  # brute force: merge all groups within 4 bits, over and over
        near = {root[int(b)] for b in fps[np.bitwise_count(fps ^ a) <= 4]}
        for x in root:
            if root[x] in near:
                root[x] = min(near)
    nodes = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    got = components(simhash.links(nodes, run_rows=run_rows)).toPandas()
    by_root = got.groupby("root").node.apply(frozenset)
    want: dict = {}
    for x, own in root.items():
        want.setdefault(own, set()).add(int(np.uint64(x).view(np.int64)))
    assert set(by_root) == {frozenset(s) for s in want.values() if len(s) > 1}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "A b c d e", None, None), (2, "a B c  d e", None, None), (2, "a b c d e", None, None), (5, None, None, None), (4, "", None, None), (None, "z", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit(0))
    got = simhash.without_copies(docs)
    assert got.columns == docs.columns and sorted(str(r.doc_id) for r in got.collect()) == ["2", "4", "None"]


def test_patterns_hold_every_item():
    lengths = cutting.length_classes(100)
    wanted = np.random.default_rng(3).integers(0, 40, len(lengths))
    found = cutting.cut(lengths, wanted, 100)
    assert (sum(p * n for p, n in found) == wanted).all() and all(p @ lengths <= 100 for p, _ in found)
    assert sum(n for _, n in found) <= 1.05 * (wanted @ lengths) / 100 + 1


def test_generated_patterns_beat_the_greedy_start():
    # Longest first puts 4 + 4 and 3 + 3 + 3 together; only 4 + 3 + 3 fills a bin of 10.
    found = cutting.cut(np.array([3, 4]), np.array([1200, 600]), 10)
    assert sum(n for _, n in found) == 600 and [p.tolist() for p, _ in found] == [[2, 1]]


def test_hopeless_buckets_meet_no_queries(spark):
    blocks = spark.createDataFrame([(0, 2, 5.0), (1, 2, float("-inf")), (2, 3, 0.0)], "block long, dimensions int, reach double")
    buckets = spark.createDataFrame([(0, 2, 9.0), (1, 2, 4.0)], "bucket long, dimensions int, longest double")
    assert sorted(map(tuple, topk.meetings(blocks, buckets).select("block", "bucket").collect())) == [(0, 0), (1, 0), (1, 1)]


def test_packed_sequences_give_back_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["word " * n + "é漢" for n in range(0, 900, 13)] + [None, "", "x" * 5000, "", " \n\n a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("rank", F.lit(1))
    got = packing.pack(docs, os.path.join(folder, packing.VOCABULARY), most=128).toPandas()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert (g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 128


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(4)
    rows = [(i, (r.normal(size=4) * r.choice([0.01, 1, 100])).tolist()) for i in range(600)]
    odd = [(700, None), (701, [float("nan")] * 4), (800, [1.0]), (None, [1.0] * 4)]
    got = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0, k=3).toPandas()
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    for q in range(0, 600, 100):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:3]
        own = got[got.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == score[best].tolist()
    assert set(got.query_id) == set(range(0, 600, 100))


def test_archives_give_back_every_payload(spark, tmp_path):
    mark = "WARC/1.1\r\n"
    large = "é<p>" * 900 + mark + mark
    pages = [(1, "http://a/é\r\nX: 1", "<p>"), (2, None, None), (3, "u", ""), (4, "u", large), (5, "u", large), (6, "u", mark), (7, "u", "a" + mark[:8]), (None, "u", "z"), (8, "u", "q" * 992 + mark)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit(1))
    warc.write_archives(df, str(tmp_path / "w"), chunk_bytes=1000)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(pages)
    for name, _, html in pages:
        payload = (html or "").encode()
        assert (got[name].payload_bytes, got[name].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
