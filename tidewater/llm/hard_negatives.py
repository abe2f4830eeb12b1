"""Mines hard negatives: rows of another label that score nearly as high with an anchor as
the anchor's best rows of its own label.

Scores are exact inner products of whole numbers, computed by table (the method of the Four
Russians). A candidate's vector is kept as bit planes, a byte for eight dimensions. For each
anchor and each eight dimensions a table holds the sums of all 256 subsets of the anchor's
components; a candidate's bytes look them up, and the planes' sums are shifted and added."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result

# Rows that meet in one task: a tile of candidates and anchors.
TILE_ROWS, TILE_ANCHORS = 16_384, 2048
LOOKUPS = 256  # candidates looked up at once, so that the sums stay in the cache


class BitPlanes:
    """Vectors of whole numbers as bytes: plane by plane from the sign down, and in each
    plane a byte for eight dimensions."""

    def __init__(self, planes: int, width: int):
        self.planes, self.groups = planes, -(-width // 8)

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The bytes of each vector (rows)."""
        shifts = np.arange(self.planes - 1, -1, -1)[:, None]
        bits = (vectors[:, None, :] >> shifts & 1).astype(np.uint8)
        return np.packbits(bits, axis=2, bitorder="little").reshape(len(vectors), self.planes * self.groups)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed.reshape(len(packed), self.planes, self.groups), axis=2, bitorder="little").astype(np.int64)
        total = -bits[:, 0]
        for plane in range(1, self.planes):
            total = 2 * total + bits[:, plane]
        return total

    def subset_sums(self, anchors: np.ndarray) -> np.ndarray:
        """By group of eight dimensions, byte and anchor: the sum of the anchor's
        components whose bits are set in the byte."""
        parts = self.unpack(anchors).reshape(len(anchors), self.groups, 8)
        sums = np.zeros((self.groups, 256, len(anchors)), np.int64)
        for bit in range(8):
            sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, :, bit].T[:, None]
        largest = np.abs(parts).sum((1, 2)).max(initial=0) << self.planes
        return sums.astype(np.int32) if largest < 1 << 31 else sums

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Inner products of all anchors (rows) with all candidates (columns)."""
        sums = self.subset_sums(anchors)
        found = np.empty((len(anchors), len(candidates)), sums.dtype)
        for start in range(0, len(candidates), LOOKUPS):
            codes = candidates[start:start + LOOKUPS].reshape(-1, self.planes, self.groups)
            total = np.zeros((len(codes), len(anchors)), sums.dtype)
            for plane in range(self.planes):
                total += total
                for group in range(self.groups):
                    part = sums[group].take(codes[:, plane, group], 0)
                    (np.subtract if plane == 0 else np.add)(total, part, out=total)
            found[:, start:start + LOOKUPS] = total.T
        return found


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by place."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")][:k]


def packed_rows(points: DataFrame, id_col: str, label_col: str, vector_col: str) -> tuple[DataFrame, BitPlanes]:
    """The usable rows as ``row`` (a number of its own), ``id``, ``label`` and ``code``
    (bit planes), saved in the shared folder."""
    usable = points.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<long>").alias("v")).where(
        F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    span = usable.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    width, low, high = (x or 0 for x in span)
    planes = BitPlanes(1 + max(high.bit_length(), (~low).bit_length() if low < 0 else 0), max(width, 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
            vectors = np.zeros((len(sizes), planes.groups * 8), np.int64)
            vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
            codes = [code.tobytes() for code in planes.pack(vectors)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.binary())], ["id", "label", "code"])

    label = usable.schema["label"].dataType.simpleString()
    coded = usable.mapInArrow(pack, f"id long, label {label}, code binary")
    return checkpoint_result(coded.withColumn("row", F.monotonically_increasing_id())), planes


def tiled(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows and anchors dealt evenly into tiles of bounded size so that each anchor meets
    each row in exactly one ``tile``. Anchors have ``wanted``, which is null for rows."""
    across, down = (max(1, -(-df.count() // size)) for df, size in ((rows, TILE_ROWS), (anchors, TILE_ANCHORS)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    right = rows.withColumn("wanted", F.lit(None).cast("array<long>")).withColumn("__own", dealt(across)).withColumn("__other", everywhere(down))
    left = anchors.withColumn("__other", dealt(down)).withColumn("__own", everywhere(across))
    return right.unionByName(left).withColumn("tile", F.col("__own") * down + F.col("__other")).drop("__own", "__other")


def mine(points: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """For each anchor and each of its ``positives`` best other rows of the same label, the
    ``negatives`` best rows of another label that score from ``low`` to ``high`` percent of
    the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; higher scores first, ties by smaller id;
    fewer rows where fewer qualify. ``anchors`` names the anchors by ``id_col``; the rows
    of ``points`` with such an id are the anchors, each on its own if an id repeats.

    Vectors are arrays of whole numbers whose scores fit in 64 bits. Rows whose label,
    vector or any component is null take no part; a shorter vector counts as followed by
    zeros. Anchors meet all rows in tiles of bounded size, first those of their label,
    then the others, so that each pair is scored once."""
    rows, planes = packed_rows(points, id_col, label_col, vector_col)
    chosen = anchors.select(F.col(id_col).cast("long").alias("id")).distinct()
    own = rows.join(chosen, "id", "left_semi")

    def search(same: bool):
        """The best rows of each anchor in a tile, of its own label or of the others."""
        def run(tile: pd.DataFrame) -> pd.DataFrame:
            tile = tile.sort_values(["id", "row"])
            is_anchor = tile["wanted"].notna().to_numpy()
            anchors, others = tile[is_anchor], tile[~is_anchor]
            codes = np.frombuffer(b"".join(others["code"]), np.uint8).reshape(len(others), -1)
            found = []
            for label, group in anchors.groupby("label"):
                picked = np.flatnonzero((others["label"] == label).to_numpy() == same)
                ids, numbers = others["id"].to_numpy()[picked], others["row"].to_numpy()[picked]
                for start in range(0, len(group), LOOKUPS):
                    part = group[start:start + LOOKUPS]
                    scores = planes.scores(np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1), codes[picked])
                    for row, anchor_id, wanted, line in zip(part["row"], part["id"], part["wanted"], scores):
                        if same:
                            top = best(line, positives + 1)
                            found += [(row, anchor_id, numbers[i], ids[i], line[i], 0) for i in top if numbers[i] != row]
                        else:
                            for score in set(wanted):
                                inside = np.flatnonzero((line >= -(-low * int(score) // 100)) & (line <= high * int(score) // 100))
                                found += [(row, anchor_id, numbers[i], ids[i], line[i], score) for i in inside[best(line[inside], negatives)]]
            return pd.DataFrame(found, columns=["anchor", "anchor_id", "other", "other_id", "score", "positive_score"], dtype="int64")

        return run

    def first(found: DataFrame, per: list[str], k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), "other_id", "other"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    shape = "anchor long, anchor_id long, other long, other_id long, score long, positive_score long"
    everyone = own.withColumn("wanted", F.array().cast("array<long>"))
    near = tiled(rows, everyone).groupBy("tile").applyInPandas(search(True), shape)
    best_own = checkpoint_result(first(near, ["anchor"], positives).select(
        F.col("anchor").alias("row"), "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")))
    wanted = best_own.groupBy("row").agg(F.collect_set("positive_score").alias("wanted"))
    far = tiled(rows, own.join(wanted, "row")).groupBy("tile").applyInPandas(search(False), shape)
    hard = first(far, ["anchor", "positive_score"], negatives)
    return best_own.join(hard.select(F.col("anchor").alias("row"), "positive_score", "rank", F.col("other_id").alias("negative_id"),
                                     F.col("score").alias("negative_score")), ["row", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
