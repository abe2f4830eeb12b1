"""Exact n-gram Jaccard join: which texts share enough of their word shingles.

Texts with equal shingle sets are joined first; one of each goes on. Every set then gives
keys such that any two similar sets share one:

- A small set gives each subset left after dropping as many shingles as a similar set may
  lack. Two similar sets have one such subset in common.
- A large set would have too many subsets. Its shingles are dealt into cells by hash, more
  cells than two similar sets of that size can differ in shingles, so some cells hold the
  same shingles in both; a cell's content is a key.

Where the one gives way to the other follows from the number of keys and the cost of
comparing the large sets' candidates. Sets that share a key are compared exactly, by
scanning inverted lists of their shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import component_labels, paired_blocks
from tidewater.operators.layout import checkpoint_result

# Comparing a large set's candidates costs about as much as this many keys.
COMPARE_COST = 16
# Sets compared side by side in one task: at most about twice as many.
BLOCK = 256
# Candidate ids sent whole to every task; more are joined by a shuffle.
SMALL_CANDIDATES = 1_000_000
SLICE_BYTES = 4_000_000

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of UTF-8 bytes, A-Z as a-z. Words are read
    eight bytes at a time, all side by side."""
    blank = np.concatenate([[True], SPACE[text], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    lanes = np.ndarray(len(text) + 1, "<u8", np.concatenate([LOWER[text], np.zeros(16, np.uint8)]).tobytes(), 0, (1,))
    hashes = sizes.astype(np.uint64)
    live, at = np.arange(len(starts)), 0
    while live.size:
        left = np.minimum(sizes[live] - at, 8).astype(np.uint64)
        lane = lanes[starts[live] + at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[live] = mixed(hashes[live] * ODD[0] + lane)
        at += 8
        live = live[sizes[live] > at]
    return starts, hashes


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text with fewer words is one
    shingle; a text without words, or null, has none."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < SLICE_BYTES):
            size += len(texts[stop].as_buffer() or b"") if texts[stop].is_valid else 0
            stop += 1
        raw = [memoryview(t.as_buffer()) if t.is_valid else b"" for t in texts[start:stop]]
        joined = np.frombuffer(b" ".join(raw), np.uint8)
        begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
        at, hashes = word_hashes(joined)
        cuts = np.searchsorted(at, begins)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            rolled = mixed(rolled * ODD[3] + hashes[i:len(hashes) - words + 1 + i]) if rolled.size else rolled
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = mixed(whole * ODD[0] + hashes[i:i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
        start = stop


class Keys:
    """Keys of shingle sets for a Jaccard similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.small = 0
        while self.subset_count(self.small + 1) <= COMPARE_COST + 2 * self.cells(self.small + 1):
            self.small += 1
        # size classes of large sets; one set of a similar pair is at most one class above the other
        self.classes = [max(1, -(-(self.small + 1) * percent // 100))]
        self.starts: dict[int, np.ndarray] = {}

    def lacking(self, size: int) -> int:
        """Most shingles of a set that are missing from a similar one."""
        return size - -(-size * self.percent // 100)

    def subset_count(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.lacking(size) + 1))

    def differing(self, largest: int) -> int:
        """Most shingles that two similar sets of up to this size do not share."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def cells(self, largest: int) -> int:
        """Cells for sets of up to this size. With more of them than shingles can differ,
        similar sets agree in several, sets with merely a common passage in few."""
        return self.differing(largest) + self.differing(largest) // 6 + 2

    def bound(self, level: int) -> int:
        """Smallest size above a class; at least the largest size similar to its smallest."""
        while len(self.classes) <= level + 1:
            self.classes.append(self.classes[-1] * 100 // self.percent + 1)
        return self.classes[level + 1]

    def edges(self, cells: int) -> np.ndarray:
        """Smallest hash of each cell."""
        if cells not in self.starts:
            self.starts[cells] = np.array([-(-(i << 64) // cells) for i in range(cells)], np.uint64)
        return self.starts[cells]

    def of(self, shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """The keys of a set, as (class, how many of them at least any similar set has
        too, keys). Sizes near the border give both kinds."""
        size, made = len(shingles), []
        if 0 < size <= self.small:
            spread = mixed(shingles)
            made.append((-1, 1, np.concatenate([
                mixed(spread.sum(keepdims=True) - spread[list(drop)].sum(keepdims=True))
                for k in range(self.lacking(size) + 1) for drop in combinations(range(size), k)])))
        if size >= self.classes[0]:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ ODD[3]))])
            own = 0
            while self.bound(own) <= size:
                own += 1
            for level in (own, own + 1):
                largest = self.bound(level) - 1
                cells = self.cells(largest)
                at = np.append(np.searchsorted(shingles, self.edges(cells)), size)
                keys = mixed(sums[at[1:]] - sums[at[:-1]] + ODD[0] * (np.arange(cells, dtype=np.uint64) + np.uint64(level << 32)))
                filled = at[1:] > at[:-1]
                # Cells that agree because they are empty tell nothing; they are left out
                # unless a similar set might agree in no others. Such a set may have left
                # out its own, so only one key is sure to be shared then.
                least = max(1, int(filled.sum()) - self.differing(largest))
                if filled.sum() > self.differing(largest):
                    keys = keys[filled]
                made.append((level, least, keys))
        return made


def similar_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by pairs of at least that similarity: one
    less than the members of each component. Overlaps are counted by scanning, for each
    set, the inverted lists of its shingles."""
    order = np.argsort(ids)
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.bincount(term)
    lists = owner[np.argsort(term, kind="stable")]
    begins = np.cumsum(held) - held
    root, links = np.arange(len(sets)), []
    for i, terms in enumerate(np.split(term, np.cumsum(sizes)[:-1])):
        shared = terms[held[terms] > 1]
        n = held[shared]
        at = np.repeat(begins[shared] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        overlap = np.bincount(lists[at], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * overlap >= percent * (sizes[:i] + sizes[i] - overlap))
        for r in np.unique(root[near]).tolist():
            low, high = sorted((r, int(root[i])))
            if low != high:
                links.append((int(ids[high]), int(ids[low])))
                root[root == high] = low
    return links


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row its id, ``n_shingles`` (distinct runs of ``words`` words) and
    ``component_id``: the smallest id reachable over links between texts whose shingle
    sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are split at ASCII white space, with A-Z in lower case. A text with fewer words
    is one shingle; a null text or one without words has none and is linked with nothing.
    Ids are whole numbers; rows that repeat an id share its component, and rows without
    one have none. No pair is missed:
    candidates are found by keys that all similar sets share, and a group that shares a
    key is compared in blocks of bounded size, however large it is."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(mixed(s).sum()), int(mixed(s ^ ODD[0]).sum())) for s in shingle_sets(batch.column("text"), words)]
            size, one, two = np.array(sets, np.uint64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (size, one, two))], ["id", "size", "p1", "p2"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Keys(percent)
        for batch in batches:
            made = [(i, *own) for i, s in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"), words)) for own in keys.of(s)]
            if not made:
                continue
            ids, levels, shared, found = zip(*made)
            counts = list(map(len, found))
            columns = [np.concatenate(found).view(np.int64), np.repeat(ids, counts),
                       np.repeat(np.array(levels, np.int32), counts), np.repeat(np.array(shared, np.int32), counts)]
            for i in range(0, len(columns[0]), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 200_000]) for c in columns], ["key", "id", "level", "least"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    def compared(part: pa.Table) -> pa.Table:
        own = part.select(["id", "shingles"]).group_by(["id", "shingles"]).aggregate([])  # an id may have several texts
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in own.column("shingles")]
        links = similar_within(own.column("id").to_numpy(), sets, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    sized = checkpoint_result(rows.mapInArrow(prints, "id long, size long, p1 long, p2 long"))
    equal = sized.where("size > 0").groupBy("p1", "p2", "size").agg(F.min("id").alias("first"))
    placed = checkpoint_result(sized.join(equal, ["p1", "p2", "size"]).select("id", "first"))
    same = placed.where("id <> first")
    # an id goes only if all of its texts are compared under another one
    copies = checkpoint_result(placed.groupBy("id").agg(F.every(F.col("id") != F.col("first")).alias("copy")).where("copy").select("id"))
    texts = rows.where("id is not null").join(_sent_if_small(copies), "id", "left_anti")

    lists = Window.partitionBy("key")
    found = texts.mapInArrow(keyed, "key long, id long, level int, least int")
    for _ in range(2):  # sets that share too few keys to be similar to any go; then their partners may
        found = found.withColumns({"first": F.min("id").over(lists), "last": F.max("id").over(lists)}).where("first < last")
        agreed = F.count(F.lit(1)).over(Window.partitionBy("id", "level"))
        found = checkpoint_result(found.withColumn("agreed", agreed).where("agreed >= least").select("key", "id", "level", "least", "first"))
    members = covering_groups(checkpoint_result(found.select("first", "id").distinct()))
    sets = texts.join(_sent_if_small(members.select("id").distinct()), "id", "left_semi").mapInArrow(with_sets, "id long, shingles binary")
    parts = paired_blocks(members, "first", "id", BLOCK).select("part", "id").join(sets, "id")
    links = parts.groupBy("part").applyInArrow(compared, "a long, b long")

    labels = component_labels(links.unionByName(same.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return sized.join(labels, sized["id"] == labels["node"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def covering_groups(members: DataFrame) -> DataFrame:
    """``members`` (each group named after its smallest id, ``first``) without groups
    whose members are all together in another group too.

    Copies of one text with edits here and there meet in many nearly equal groups. Each
    group is held against the first one that its own ``first`` belongs to; that one may go
    for the same reason, but the chain ends in a group that stays and holds them all."""
    other = members.groupBy("id").agg(F.min("first").alias("other")).withColumnRenamed("id", "first")
    against = members.join(other.where("other < first"), "first")
    there = members.select(F.col("first").alias("other"), "id", F.lit(True).alias("there"))
    covered = against.join(there, ["other", "id"], "left").groupBy("first").agg(F.every(F.coalesce("there", F.lit(False))).alias("covered"))
    return checkpoint_result(members.join(covered.where("covered"), "first", "left_anti"))


def _sent_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= SMALL_CANDIDATES else ids


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The whole rows that stay when of each group of similar texts only the one with the
    smallest id does. See ``similar_groups`` for options.

    Rows are told apart by id and text, so the texts of a repeated id are judged one by one;
    rows equal in both stay or go together. A row without an id stays if none of its group
    has one. An empty table gives an empty one."""
    own = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(1))
    keyed = docs.select(own.alias("key"), F.col(text_col).alias("text"))
    groups = similar_groups(keyed, "key", **options)
    ids = docs.select(own.alias("key"), F.struct(F.col(id_col).isNull(), F.col(id_col), own).alias("place"))
    placed = groups.select("key", "component_id").distinct().join(ids, "key")
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"), F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    gone = checkpoint_result(placed.join(first, "component_id").where("place <> first").select(F.col("key").alias("__gone")).distinct())
    return docs.join(_sent_if_small(gone), own == F.col("__gone"), "left_anti")
