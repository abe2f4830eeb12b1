"""Repeated passages, site lines and vector search against plain Python."""

import os
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm import nearest, repeats, site_lines
from tidewater.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_suffix_array(symbols):
    order = suffix_array(np.array(symbols, np.uint16))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    before, common = common_prefixes(np.array(symbols, np.uint16), order)
    for a, b in zip(order.tolist(), order[1:].tolist()):
        shared = os.path.commonprefix([symbols[a:], symbols[b:]])
        assert (before[b], common[b]) == (a, len(shared))


def without_repeats(bodies, length):
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield len(body), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(c for c, g in zip(body, gone) if not g)


@pytest.mark.parametrize("block", [4096, 2])
def test_cut_repeats(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "PIECE", 1500)
    rnd = random.Random(5)
    prose = lambda n: "".join(rnd.choices("abcdé ñ\n", k=n))
    passages = [prose(150), prose(260), "=" * 400, prose(900)]
    texts = [None, "", "short", "-" * 5000] + [
        prose(rnd.randrange(300)) + rnd.choice(passages)[rnd.randrange(60):] + prose(rnd.randrange(300)) for _ in range(40)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, anchor int")
    got = sorted(map(tuple, repeats.cut_repeats(docs).collect()))
    want = list(without_repeats([(t or "").encode() for t in texts], 200))
    assert [(*r[1:4], bytes(r[4])) for r in got] == want
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_same_parts_in_another_order_are_kept(spark):
    rnd = random.Random(6)
    w, a, b = ("".join(rnd.choices("abcdefgh ", k=n)) for n in (63, 5, 6))
    texts = [w + a + w + b + w, w + b + w + a + w]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeats.cut_repeats(docs).collect()] == [0, 0]


def test_common_passage_is_searched_in_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 32)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    search = repeats.repeated_bytes

    def bounded(bodies, length):
        assert sum(map(len, bodies)) <= 2 * 20_000
        return search(bodies, length)

    monkeypatch.setattr(repeats, "repeated_bytes", bounded)
    rnd = random.Random(8)
    prose = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    passage = prose(500)
    texts = [prose(250) + passage + prose(250) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, repeats.cut_repeats(docs).collect()))
    assert [(*r[1:4], bytes(r[4])) for r in got] == list(without_repeats([t.encode() for t in texts], 200))


def test_drop_site_lines(spark):
    pages = [(i, "http://A.example/x", f"Menu\nstory {i}\n\n  Menu \nend {i % 2}") for i in range(10)]
    pages += [(20 + i, "http://small.example/", "Menu\nsame") for i in range(3)] + [(40, "http://single.example/", "Menu\nonly"), (30, None, "Menu"), (31, "not a url", None), (0, "http://a.example/", "Menu\nextra")]
    table = spark.createDataFrame(pages, "page_id long, url string, n_lines string")
    rows = site_lines.drop_site_lines(table, "page_id", site_lines.host_of(F.col("url")), F.col("n_lines"), max_share=0.6).collect()
    got = Counter((r.page_id, r.n_lines, r.n_dropped, r.text) for r in rows)
    want = Counter([(i, 4, 2, f"story {i}\nend {i % 2}") for i in range(10)] + [(20 + i, 2, 2, "") for i in range(3)] + [(40, 2, 0, "Menu\nonly")]
                   + [(30, 1, 0, "Menu"), (31, 0, 0, ""), (0, 2, 1, "extra")])
    assert got == want
    assert site_lines.drop_site_lines(table.limit(0), "page_id", F.col("url"), F.col("n_lines")).count() == 0


def test_html_lines(spark):
    html = "<div>One <b>bold</b></div><!-- <p>no</p> --><script>var a='<p>';</script><p>Two"
    text = spark.range(1).select(site_lines.html_lines(F.lit(html))).first()[0]
    assert [line.strip() for line in text.split("\n") if line.strip()] == ["One bold", "Two"]


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TREE_POINTS", 150)
    monkeypatch.setattr(nearest, "QUERY_CHUNK", 7)
    rnd = np.random.default_rng(1)
    vectors = np.concatenate([rnd.integers(-9, 10, (300, 3)), np.tile([[5, 5, 5]], (120, 1)), np.zeros((5, 3), int)])
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    points = spark.createDataFrame(rows + [(900, None), (901, [1, None, 2]), (902, [])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, nearest.top_k(points, points.where("vec_id % 20 = 0"), k=6).collect()))
    want = []
    for q in range(0, len(rows), 20):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(len(rows)) if i != q)[:6]
        want += [(q, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    assert got == want
    twice = points.where("vec_id = 0")
    assert nearest.top_k(points, twice.union(twice), k=6).count() == 6
    few = points.where("vec_id < 2")
    assert nearest.top_k(few, few, k=5).count() == 2
    assert nearest.top_k(points.limit(0), points, k=5).count() == 0


def test_vectors_of_other_lengths(spark):
    points = spark.createDataFrame([(1, [2]), (2, [1, 3]), (3, [0, 4])], "vec_id long, vector array<long>")
    queries = spark.createDataFrame([(7, [1, 1, 9, 9]), (8, [1])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, nearest.top_k(points, queries, k=2).collect()))
    assert got == [(7, 1, 2, 4), (7, 2, 3, 4), (8, 1, 1, 2), (8, 2, 2, 1)]


@pytest.mark.parametrize("largest, kinds", [(9, 4000), (2 ** 30, 4000), (9, 3)])
def test_many_queries_search_a_tree_at_once(largest, kinds):
    rnd = np.random.default_rng(3)
    vectors = rnd.integers(-largest, largest + 1, (kinds, 5))[np.arange(4000) % kinds]
    ids = rnd.permutation(4000)
    tree = nearest.MTree(ids, vectors)
    scores = vectors[:300] @ vectors.T
    scores[ids[:300, None] == ids] = nearest.NONE
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :7]
    want = np.take_along_axis(scores, order, 1)
    for least in np.full(300, -np.inf), want[:, -1].astype(float):
        got, names = tree.search(ids[:300], vectors[:300], 7, least)
        assert (got == want).all() and (names == ids[order]).all()


def test_saved_tree_is_smaller_than_its_points():
    vectors = np.random.default_rng(4).integers(-1024, 1025, (3000, 64))
    assert len(pickle.dumps(nearest.MTree(np.arange(3000), vectors).__dict__)) < vectors.nbytes / 2


def test_groups_out_of_reach_are_passed_over():
    rnd = np.random.default_rng(2)
    centres = rnd.integers(-100, 101, (12, 8)).astype(float)
    groups = [c + rnd.integers(-9, 10, (40, 8)) for c in centres]
    radii = np.array([np.sqrt(((g - c) ** 2).sum(1)).max() for g, c in zip(groups, centres)])
    queries = np.concatenate([g[:2] for g in groups] + [np.zeros((1, 8))])
    scores = np.stack([queries @ g.T for g in groups], axis=1)
    least = np.sort(scores.reshape(len(queries), -1), axis=1)[:, -10]
    reached = nearest.groups_in_reach(queries, least, centres, radii)
    assert reached[(scores >= least[:, None, None]).any(axis=2)].all()
    assert reached[:-1].mean() < 0.5
    assert nearest.groups_in_reach(queries, np.full(len(queries), -np.inf), centres, radii).all()
