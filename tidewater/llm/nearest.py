"""Exact search for the largest inner products with M-trees.

Points are grouped around the nearest of some centres, and each group is dealt into trees
of bounded size. A query first searches one tree of its likeliest group. The score of the
last point found there, with each group's centre and radius, tells which other groups can
hold anything better; only their trees are searched.

Within a tree, inner products become distances by one more coordinate that gives all points
the same length. A tree is made of pages: each has a pivot, the radius that covers all
points below it, and its entries' distances to the pivot. Many queries go through a tree
together, each to its nearest page first. The stored distances tell which entries and pages
the triangle inequality rules out; the others are compared with all queries that still need
them in one matrix product."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result

PAGE = 512
TREE_POINTS = 8192
QUERY_CHUNK = 1024
# Most centres that points are grouped around; every task knows them all.
GROUPS = 256
# Distances are compared with this relative allowance for rounding.
SLACK = 1e-9
# Score of a place for which there is no point.
NONE = -np.iinfo(np.int64).max


class MTree:
    """Pages over the rows of ``vectors`` (whole numbers), whose ids are ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        self.reach = squares.max(initial=0.0)
        self.lifted = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.pivot, self.radius, self.below, self.apart = [], [], [], []
        self.root = self.page(np.arange(len(ids)), 0) if len(ids) else None
        self.pivot, self.radius = np.array(self.pivot), np.array(self.radius)
        del self.lifted  # only building needs it
        self.vectors = vectors.astype(np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0))))  # the smallest that holds all

    def distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[pivot]) ** 2).sum(1))

    def page(self, rows: np.ndarray, pivot: int) -> int:
        """Build the page of these rows; returns its number. ``below`` holds the rows of a
        leaf, or the numbers of the pages below; ``apart`` their distances to the pivot."""
        away = self.distances(rows, pivot)
        number = len(self.pivot)
        self.pivot.append(pivot)
        self.radius.append(float(away.max()))
        self.below.append((True, rows))
        self.apart.append(away)
        if len(rows) > PAGE:
            pivots = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // PAGE) + 1)).astype(int)]
            nearest = np.argmin(np.stack([self.distances(rows, p) for p in pivots]), axis=0)
            groups = [(p, rows[nearest == i]) for i, p in enumerate(pivots) if (nearest == i).any()]
            if len(groups) == 1:  # the pivots are equal
                groups = [(pivot, rows[i:i + PAGE]) for i in range(0, len(rows), PAGE)]
            pages = [self.page(group, p) for p, group in groups]
            self.below[number] = (False, np.array(pages))
            self.apart[number] = self.distances(np.array([p for p, _ in groups]), pivot)
        return number

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query (row) the scores and ids of the ``k`` best points, best first,
        ties by smaller id; ``own`` holds the id that each query leaves out. Points that
        score below ``least`` may be missing. Places without a point score ``NONE``."""
        squares = (queries.astype(float) ** 2).sum(1)
        lengths = squares + self.reach
        slack = SLACK * np.sqrt(lengths)
        # Products of floats are faster, and exact while no sum can exceed 53 bits.
        kind = float if self.reach * squares.max(initial=0.0) < 2.0 ** 106 else np.int64
        vectors, queries = self.vectors.astype(kind), queries.astype(kind)
        scores, ids = np.full((len(queries), k), NONE), np.zeros((len(queries), k), self.ids.dtype)
        least = least.astype(float)  # from here on what a point must score to be taken

        def away(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(lengths[rows, None] - 2.0 * scores, 0))

        def visit(page: int, rows: np.ndarray, here: np.ndarray) -> None:
            """Search a page for the queries ``rows``, which are ``here`` away from its pivot."""
            limit = away(rows, least[rows, None])[:, 0] + slack[rows]
            near = here - self.radius[page] <= limit
            rows, here, limit = rows[near], here[near, None], limit[near, None]
            leaf, entries = self.below[page]
            near = np.abs(here - self.apart[page]) - (0 if leaf else self.radius[entries]) <= limit
            needed = near.any(0)
            if not needed.any():
                return
            entries, near = entries[needed], near[:, needed]
            found = queries[rows] @ vectors[entries if leaf else self.pivot[entries]].T
            if leaf:
                take(rows, found, self.ids[entries])
                return
            distances = away(rows, found)
            nearest = np.where(near, distances, np.inf).argmin(1)[:, None] == np.arange(len(entries))
            for turn in near & nearest, near & ~nearest:  # what is found first narrows the rest
                for i in np.flatnonzero(turn.any(0)):
                    visit(entries[i], rows[turn[:, i]], distances[turn[:, i], i])

        def take(rows: np.ndarray, found: np.ndarray, those: np.ndarray) -> None:
            """Keep the best of what these queries have and the points ``those``, scored in ``found``."""
            good = (found >= least[rows, None]) & (own[rows, None] != those)
            some = good.any(1)
            rows, found = rows[some], np.where(good[some], found[some].astype(np.int64), NONE)
            both = np.hstack([scores[rows], found])
            names = np.hstack([ids[rows], np.broadcast_to(those, found.shape)])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            least[rows] = np.maximum(least[rows], scores[rows, -1])

        every = np.arange(len(queries))
        visit(self.root, every, away(every, queries @ vectors[self.pivot[self.root], None].T)[:, 0])
        return scores, ids


def groups_in_reach(queries: np.ndarray, least: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each query (row) and group (column), whether a point no farther from the centre
    than the radius can have an inner product of at least ``least`` with the query."""
    lengths = np.sqrt((queries ** 2).sum(1))[:, None]
    allowance = SLACK * lengths * (np.sqrt((centres ** 2).sum(1)) + radii)
    return queries @ centres.T + lengths * radii + allowance >= least[:, None]


def top_k(points: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query the ``k`` points with the largest inner product, its own id left
    out: ``query_id``, ``rank`` from 1, the point's id and ``score``; ties go to the
    smaller id. Fewer rows if there are fewer points.

    Vectors are arrays of whole numbers; those that are null, hold a null or are empty
    take no part; a shorter vector counts as followed by zeros. A query given twice counts
    once. Each tree is built once and saved, and holds a bounded number of points however
    many lie around one centre."""
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    points, queries = usable(points), usable(queries).distinct()
    seen = Observation()  # counts the points while centres are drawn from them
    drawn = points.observe(seen, F.count(F.lit(1)).alias("points"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("width")).orderBy(
        F.xxhash64("id"), "vector").limit(GROUPS).select("vector").toArrow()
    n, width = seen.get["points"], seen.get["width"]

    def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = pc.list_slice(vectors, 0, width)
        made = np.zeros((len(vectors), width), np.int64)
        held = np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]
        made[held] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
        return made

    centres = np.unique(matrix(drawn.column("vector")[:max(1, -(-n // TREE_POINTS))]), axis=0).astype(float)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = matrix(batch.column("vector")).astype(float)
            group = np.argmin((centres ** 2).sum(1) - 2 * made @ centres.T, axis=1)
            away = np.sqrt(((made - centres[group]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group), pa.array(away)], ["id", "vector", "group", "away"])

    def build(part: pa.Table) -> pa.Table:
        tree = MTree(part.column("id").to_numpy(), matrix(part.column("vector")))
        return pa.table({"tree": part.column("tree").slice(0, 1), "pages": pa.array([pickle.dumps(tree.__dict__)], pa.binary())})

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(centres):
                group = np.argmax(matrix(batch.column("vector")) @ centres.T, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group)], ["id", "vector", "group"])

    def in_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column("least").to_numpy(zero_copy_only=False)
            reached = groups_in_reach(matrix(batch.column("vector")).astype(float), least, centres, radii)
            groups = pa.array([np.flatnonzero(r) for r in reached], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, groups], [*batch.schema.names, "groups"])

    def pack(part: pa.Table) -> pa.Table:
        packed = pickle.dumps((part.column("id").to_numpy(), matrix(part.column("vector")), part.column("least").to_numpy()))
        return pa.table({"tree": part.column("tree").slice(0, 1), "queries": pa.array([packed], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pages, packed in zip(batch.column("pages"), batch.column("queries")):
                tree = object.__new__(MTree)
                tree.__dict__ = pickle.loads(pages.as_py())
                own, vectors, least = pickle.loads(packed.as_py())
                scores, ids = tree.search(own, vectors, k, least)
                found = scores > NONE
                columns = [np.repeat(own, found.sum(1)), ids[found], scores[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    tree = lambda part: F.shiftleft("group", 32) + part  # trees of a group are numbered from 0
    near = checkpoint_result(points.mapInArrow(grouped, "id long, vector array<long>, group long, away double").withColumn(
        "row", F.monotonically_increasing_id()))
    sizes = near.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TREE_POINTS).alias("trees"), F.max("away").alias("radius"))
    radii = np.zeros(len(centres))
    for size in sizes.collect():
        radii[size.group] = size.radius
    sizes = F.broadcast(sizes.select("group", "trees"))  # a row for each centre
    dealt = near.join(sizes, "group").select(tree(F.pmod("row", "trees")).alias("tree"), "id", "vector")
    built = checkpoint_result(dealt.groupBy("tree").applyInArrow(build, "tree long, pages binary"))

    def searched(routed: DataFrame) -> DataFrame:
        blocks = routed.select("tree", "id", "vector", "least", F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk")).groupBy(
            "tree", "chunk").applyInArrow(pack, "tree long, queries binary")
        return blocks.join(built, "tree").select("pages", "queries").mapInArrow(search, "query_id long, id long, score long")

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    home = checkpoint_result(queries.mapInArrow(likeliest, "id long, vector array<long>, group long").join(sizes, "group").select(
        "id", "vector", tree(F.pmod(F.xxhash64("id"), "trees")).alias("home")))
    chunks = max(1, -(-home.count() // QUERY_CHUNK))
    first = checkpoint_result(searched(home.withColumns({"tree": F.col("home"), "least": F.lit(float("-inf"))})))
    reached = first.withColumn("rank", place).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    known = home.join(reached, "id", "left").fillna(float("-inf"), "least")
    others = known.mapInArrow(in_reach, "id long, vector array<long>, home long, least double, groups array<long>").select(
        "id", "vector", "home", "least", F.explode("groups").alias("group")).join(sizes, "group")
    every = others.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
    routed = every.withColumn("tree", tree(F.col("part"))).where("tree <> home")
    found = first.unionByName(searched(routed))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
