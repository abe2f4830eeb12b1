"""Exact copies, near copies and source mixing against plain Python."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import components, exact_copies, mixing, similar_sets

SCHEMA = "doc_id long, text string, source string, keep_id string"  # keep_id: a name that the results use too


@pytest.fixture(scope="module")
def copies(spark):
    texts = ["a b", "a b", None, "", "c", "a b", "x" * 300_000, "a  b", "c"]
    return spark.createDataFrame([(i, t, "s", "other") for i, t in enumerate(texts)] + [(1, "a b", "s", "other")], SCHEMA)


@pytest.mark.parametrize("digest", [F.md5, lambda body: F.substring(F.md5(body), 1, 1), lambda body: F.lit("same")])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copy_groups(copies, keep, digest):
    rows = [(r.doc_id, r.text or "") for r in copies.collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    pick = min if keep == "smallest" else max
    want = sorted((i, pick(groups[t]), len(groups[t]), i == pick(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, exact_copies.copy_groups(copies, keep=keep, digest=digest).collect())) == want


def test_drop_copies_keeps_whole_rows(copies):
    got = exact_copies.drop_copies(copies)
    assert got.columns == copies.columns
    assert sorted((r.doc_id, r.text) for r in got.collect() if r.doc_id != 6) == [(0, "a b"), (2, None), (4, "c"), (7, "a  b")]
    assert exact_copies.drop_copies(copies.limit(0)).count() == 0
    assert exact_copies.copy_groups(copies.limit(0)).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_rows_without_id_stay(spark, keep):
    rows = [(None, "one two"), (None, "one two"), (None, "three four"), (5, "five six"), (None, "five six"), (7, "seven")]
    docs = spark.createDataFrame([(*r, "s", "x") for r in rows], SCHEMA)
    want = {(None, "one two"), (None, "three four"), (5, "five six"), (7, "seven")}
    for step in (lambda d: exact_copies.drop_copies(d, keep=keep), similar_sets.drop_similar, mixing.repeat_to_mix):
        docs = step(docs).checkpoint()
        assert docs.count() == 4 and {(r.doc_id, r.text) for r in docs.collect()} == want


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_groups_miss_no_link(spark, words, percent):
    rnd = random.Random(percent)
    texts = [None, "", "  ", "one", "One", "one two", "A b c d e f"]
    for size in (4, 7, 9, 12, 15, 18, 25, 60, 200):
        base = [f"w{rnd.randrange(10_000)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.randrange(1 + size // 12 + 1)):
                copy[rnd.randrange(size)] = f"v{rnd.randrange(99)}"
            texts.append(" ".join(copy[rnd.randrange(2):]))
    common = " ".join(f"c{i}" for i in range(40))  # a passage that many texts share
    texts += [common + " " + " ".join(f"u{rnd.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    rnd.shuffle(texts)
    sets = [shingles(t, words) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "key") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = similar_sets.drop_similar(docs, words=words, percent=percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in enumerate(root) if i == r}


@pytest.mark.parametrize("percent,small,large", [(80, 8, 10), (80, 12, 15), (85, 13, 15)])
def test_similar_sets_share_enough_keys(percent, small, large):
    keys, rnd = similar_sets.Keys(percent), np.random.default_rng(large)
    for _ in range(20_000):
        whole = rnd.integers(0, 1 << 64, large, np.uint64)
        one, other = ({level: (least, set(found.tolist())) for level, least, found in keys.of(np.sort(s))} for s in (whole, whole[:small]))
        assert any(len(one[level][1] & other[level][1]) >= max(one[level][0], other[level][0]) for level in one.keys() & other.keys())


def test_similar_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 3)
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(20)], "doc_id long, text string")
    assert {r.component_id for r in similar_sets.similar_groups(docs, words=1, percent=90).collect()} == {0}


def test_similar_groups_of_an_id_with_two_texts(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, two + " more"), (4, "else")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in similar_sets.similar_groups(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_similar_groups_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_groups(docs).count() == 0


def test_component_labels(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (100, 101)]
    labels = {r.node: r.component for r in components.component_labels(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert labels == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


@pytest.fixture(scope="module")
def library(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(["w"] * rnd.randrange(400)), rnd.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(600)]
    return spark.createDataFrame(rows + [(600, None, "a", "x"), (601, "w " * 20_000, "z", "x"), (602, "", "empty", "x")], SCHEMA)


def test_mix_reaches_its_targets(library):
    rows = mixing.words_taken(library.select("doc_id", "text", "source", F.lit("size").alias("size"))).collect()
    assert len(rows) == 603
    total = sum(r["size"] for r in rows)
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(total)
    sizes = defaultdict(int)
    for r in library.collect():
        sizes[r.source] += len((r.text or "").split())
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    share, full = {}, set()
    while True:  # what a source cannot take is shared out again
        free = [s for s in sizes if s not in full]
        rest = total - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in sizes}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert {sizes[s]: share[s] for s in sizes} == pytest.approx(target)
    for source, want in target.items():
        assert want <= 3 * source + 1e-6 and abs(taken[source] - want) <= 3 * 64 + 0.01 * want


@pytest.fixture(scope="module")
def small_sources(spark):
    rows = [(i, "w " * 10, f"s{i}", "x") for i in range(300)] + [(1000 + i, "w " * 50, "large", "x") for i in range(200)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_plays_small_sources(small_sources):
    rows = mixing.words_taken(small_sources).collect()
    small = [r for r in rows if r["size"] == 10]
    assert all(r.taken > 0 and abs(r.taken - r.target) <= 1 for r in small)
    assert sum(r.taken for r in rows) == 13_000
    assert {r.doc_id for r in mixing.repeat_to_mix(small_sources).collect()} >= set(range(300))


def test_mix_is_even_throughout(small_sources):
    rows, plays = mixing.mix(small_sources)
    large = {r.row for r in rows.where("source = 'large'").collect()}
    slots = {p.slot: p.row in large for p in plays.collect()}
    assert sorted(slots) == list(range(len(slots)))
    share = sum(slots.values()) / len(slots)
    for start in range(0, len(slots) - 50, 50):
        assert abs(sum(slots[i] for i in range(start, start + 50)) - 50 * share) <= 5


def test_mix_does_not_depend_on_row_order(library):
    assert sorted(mixing.words_taken(library).collect()) == sorted(mixing.words_taken(library.repartition(7, "text").orderBy(F.desc("doc_id"))).collect())


def test_repeat_to_mix_returns_whole_rows(library):
    got = mixing.repeat_to_mix(library)
    assert got.columns == library.columns
    assert max(r["count"] for r in got.groupBy("doc_id").count().collect()) <= 3
    assert mixing.repeat_to_mix(library.limit(0)).count() == 0
    assert mixing.words_taken(library.where("text is null")).first().taken == 0
