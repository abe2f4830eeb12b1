"""Draws documents so that the draw looks like a target corpus (importance resampling).

Texts are compared by hashed runs of words: how much likelier a document's runs are in the
target than in the corpus is its weight, and weights with random noise decide the draw, so
that likelier documents are favoured but others still have a chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import SPACE, SpanChecksums, byte_slices, lay_out_words
from tidewater.llm.words import add_columns, opened, ship
from tidewater.operators.layout import checkpoint_result
from tidewater.operators.ranking import global_positions


class RunBuckets:
    """Buckets of all runs of 1 to ``words`` words of a text. Words are runs of ASCII
    digits, letters (capitals as small ones) and non-ASCII characters."""

    def __init__(self, words: int, buckets: int):
        self.words, self.buckets = words, buckets
        self.checksum = SpanChecksums()
        self.letters = np.array([ord(c.lower()) if c.isalnum() or b > 127 else SPACE for b, c in enumerate(map(chr, range(128)))]
                                + list(range(128, 256)), np.uint8)

    def runs(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Number of words of each text; and for each run length, the texts and the
        buckets of the runs."""
        laid, ends, counts = lay_out_words(data, edges, self.letters)
        starts, text = np.concatenate([[0], ends[:-1] + 1])[:len(ends)], np.repeat(np.arange(len(counts)), counts)

        def by_length():
            for more in range(min(self.words, len(ends))):
                first = np.flatnonzero(text[:len(text) - more] == text[more:])
                yield text[first], self.checksum(laid, starts[first], ends[first + more]) % self.buckets

        return counts, by_length()


def bucket_counts(docs: DataFrame, runs: RunBuckets, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket. Each task sends one number for
    each bucket, whatever the size of its texts."""
    tool = ship(docs.sparkSession, runs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(opened(tool).buckets, np.int64)
        for batch in batches:
            for _, data, edges in byte_slices(batch, text_col):
                for _, found in opened(tool).runs(data, edges)[1]:
                    total += np.bincount(found, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(runs.buckets, np.int64)
    for bucket, n in counted.collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target than
    in the source, one added to every count, rounded down."""
    n = len(source)
    up, down = (target + 1.0) * (float(source.sum()) + n), (source + 1.0) * (float(target.sum()) + n)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, runs: RunBuckets, text_col: str = "text") -> DataFrame:
    """Every row with ``n_words``, ``n_features`` (its runs of words) and ``weight``, the
    mean gain of its runs, rounded down (no runs: 0). Columns of these names are replaced."""
    tool = ship(docs.sparkSession, (runs, gains))
    names = ["n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, gains = opened(tool)
        for batch in batches:
            for part, data, edges in byte_slices(batch, text_col):
                words, by_length = runs.runs(data, edges)
                n, total = np.zeros_like(words), np.zeros_like(words)
                for text, found in by_length:
                    n += np.bincount(text, minlength=len(n))
                    total += np.bincount(text, gains[found], len(n)).astype(np.int64)
                made = [pa.array(column) for column in (words, n, total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *names])

    return add_columns(docs, run, dict.fromkeys(names, "long"))


def noise(key: Column, seed: int) -> Column:
    """Thousand times a Gumbel-distributed number, rounded down, made from a hash of the
    seed and the key (null: empty), so that a rerun draws the same."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digits, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def draw_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, words: int = 2,
               buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they
    resemble the texts of ``target``.

    One row per document, without its text: the id, ``n_features``, ``weight``, ``score``
    (weight plus noise) and ``rank``, which runs from 1 over the drawn documents, highest
    score first and ties by smaller id; null if not drawn. All texts count, whole; a null
    text is empty, rows that repeat an id are documents of their own, and with an empty
    target every bucket is judged by its rarity alone."""
    runs = RunBuckets(words, buckets)
    gains = bucket_gains(bucket_counts(docs, runs, text_col), bucket_counts(target, runs, text_col))
    weighed = weigh(docs.select(F.col(id_col), F.col(text_col).alias("text")), gains, runs).drop("text")
    scored = checkpoint_result(weighed.withColumn("score", F.col("weight") + noise(F.col(id_col), seed)))
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    placed = global_positions(scored.where(fit), [F.desc("score"), F.asc(id_col)], "rank")
    ranked = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(id_col, "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, ranks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that ``draw_ranks`` has drawn, with all their columns."""
    return docs.join(ranks.where("rank is not null").select(id_col).distinct(), id_col, "left_semi")
