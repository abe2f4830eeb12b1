"""Drawing, mining and scoring of documents against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import hard_negatives, importance, quality, spans


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=1, max_size=400), st.lists(st.tuples(st.integers(0, 399), st.integers(1, 400)), min_size=1, max_size=20))
def test_span_checksums(data, wanted):
    cut = [(a % len(data), min(a % len(data) + n, len(data))) for a, n in wanted]
    starts, ends = np.array(cut).T
    found = spans.SpanChecksums(reach=16)(np.frombuffer(data, np.uint8), starts, ends)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in cut]


def runs_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(w.encode()) % 97 for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected_draw(docs, target, percent, least):
    runs = [(i, *runs_of(t)) for i, t in docs]
    s, t = Counter(b for r in runs for b in r[2]), Counter(b for x in target for b in runs_of(x)[1])
    up, down = sum(s.values()) + 97, sum(t.values()) + 97
    gain = [math.floor(1000 * math.log((t[b] + 1) * up / ((s[b] + 1) * down))) for b in range(97)]
    rows = []
    for i, n, found in runs:
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((n, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1]))
    drawn = {id(r): place + 1 for place, r in enumerate(fit[:len(fit) * percent // 100])}
    return Counter((*r[1:], drawn.get(id(r))) for r in rows)


def test_draw_ranks(spark, monkeypatch):
    monkeypatch.setattr(spans, "SLICE_BYTES", 300)
    rnd = random.Random(3)
    texts = [None, "", " .,", "One", "É ÉCOLE Ab-aB 9", "长" * 90 + " x"] + [" ".join(rnd.choices(["Tea", "oak", "re", "ß1", "mill"], k=n)) for n in range(60)]
    docs = list(enumerate(texts)) + [(7, "tea oak tea oak tea")]
    target = ["tea oak", None, "mill, tea"]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, weight int")
    other = spark.createDataFrame([(t,) for t in target], "text string")
    ranks = importance.draw_ranks(table, other, percent=40, least_words=5, buckets=97)
    assert Counter(map(tuple, ranks.collect())) == expected_draw(docs, target, 40, 5)
    drawn = importance.drawn_documents(table, ranks)
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranks.collect() if r["rank"]}
    assert importance.draw_ranks(table.limit(0), other).count() == 0
    assert importance.draw_ranks(table, other.limit(0), buckets=97).count() == len(docs)


def expected_negatives(rows, anchors, positives, negatives):
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for a in rows:
        if a[0] not in anchors:
            continue
        others = sorted((-score(a, r), r[0], r[1]) for r in rows if r is not a)
        for p, i, _ in [o for o in others if o[2] == a[1]][:positives]:
            fit = [o for o in others if o[2] != a[1] and -50 * p <= -100 * o[0] <= -95 * p][:negatives]
            yield from ((a[0], i, place + 1, n, -p, -s) for place, (s, n, _) in enumerate(fit))


@pytest.mark.parametrize("size", [9, 70_000])
def test_mine(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 6)
    monkeypatch.setattr(hard_negatives, "LOOKUPS", 5)
    rnd = random.Random(size)
    rows = [(i, rnd.choice("aab"), [rnd.randint(-size, size) for _ in range(9)]) for i in range(150)]
    rows += [(200 + i, rnd.choice("ab"), [size] * 9) for i in range(60)] + [(300, "c", [size]), (301, "b", []), (302, "c", [size // 2])]
    unused = [(400, None, [1] * 9), (401, "a", None), (402, "a", [1, None])]
    table = spark.createDataFrame(rows + unused, "vec_id long, label string, vector array<long>")
    got = hard_negatives.mine(table, table.where("vec_id % 10 = 0"), positives=4, negatives=2)
    assert Counter(map(tuple, got.collect())) == Counter(expected_negatives(rows, range(0, 500, 10), 4, 2))
    assert hard_negatives.mine(table.limit(0), table).count() == 0
    assert hard_negatives.mine(table, table.limit(0)).count() == 0


def test_quality_of_unseen_texts(spark):
    rnd = random.Random(4)
    prose = lambda: " ".join(rnd.choices(["the", "mill", "stands", "by", "a", "river,", "and", "it", "turns."], k=rnd.randint(5, 80)))
    poor = [lambda: prose().upper() + "!!", lambda: prose().replace(" ", "$$ "), lambda: "mill " * rnd.randint(9, 50)]
    made = [(i, prose() if i % 3 else rnd.choice(poor)(), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in made] + [(5, "other text", "own"), (None, None, None), (-1, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made if i < 600] + [(0, 0), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = quality.score(docs, model)
    assert scored.columns == docs.columns and scored.count() == 903
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored.collect() if r.doc_id and r.doc_id >= 600]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    untaught = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, untaught).collect()} == {0.5}
    one_sided = quality.train(docs, labels.where("quality = 1"))
    assert quality.score(docs, one_sided).where("score < 0.7").count() == 0
    assert quality.score(docs.limit(0), model).count() == 0
