"""Scores texts for quality with a generalised additive model.

A text is measured by a dozen simple features. The model holds a lookup table for each
feature and for a few pairs of features; a score is the sum of one entry of each, so every
feature's effect can be read off its table. The tables are learned by boosting: in turn,
each gets a small step from a shallow tree fitted to what is still unexplained."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import SPACE, SpanChecksums, byte_slices, lay_out_words
from tidewater.llm.words import add_columns, opened, ship

FEATURES = ["words (log)", "characters a word", "capitals a letter", "digits a character", "punctuation a character",
            "symbols a character", "lines a word", "words like the one before", "distinct words", "short words"]
BINS, PAIR_BINS, PAIRS = 48, 12, 6
ROUNDS, STEP = 120, 0.15
CAPITAL, LETTER, REST, DIGIT, LINE, BLANK, PUNCTUATION, SYMBOL = range(8)


def byte_kinds() -> np.ndarray:
    """What each byte of UTF-8 text is. All characters beyond ASCII count as letters; their
    later bytes are ``REST``."""
    kind = lambda c: (CAPITAL if c.isupper() else LETTER if c.isalpha() else DIGIT if c.isdigit() else LINE if c == "\n"
                      else BLANK if c <= " " else PUNCTUATION if c in ".,;:?'\"()-" else SYMBOL)
    return np.array([kind(chr(b)) if b < 128 else REST if b < 192 else LETTER for b in range(256)])


class TextMeasures:
    """The features of texts, one row for each text."""

    def __init__(self):
        self.kinds = byte_kinds()
        self.letters = np.where(np.isin(self.kinds, [BLANK, LINE]), SPACE, np.arange(256)).astype(np.uint8)
        self.checksum = SpanChecksums()

    def __call__(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        n = len(edges) - 1
        kinds = np.bincount(np.repeat(np.arange(n) * 8, np.diff(edges)) + self.kinds[data], minlength=n * 8).reshape(n, 8)
        laid, ends, words = lay_out_words(data, edges, self.letters)
        starts, text = np.concatenate([[0], ends[:-1] + 1])[:len(ends)], np.repeat(np.arange(n), words)
        key = text << 32 | self.checksum(laid, starts, ends)
        again = np.bincount(text[1:][key[1:] == key[:-1]], minlength=n)
        distinct = np.bincount(np.unique(key) >> 32, minlength=n)
        short = np.bincount(text[ends - starts <= 3], minlength=n)
        characters, some = np.maximum(kinds.sum(1) - kinds[:, REST], 1), np.maximum(words, 1)
        letters = kinds[:, CAPITAL] + kinds[:, LETTER]
        return np.column_stack([
            np.log2(words + 1), (characters - kinds[:, BLANK] - kinds[:, LINE]) / some, kinds[:, CAPITAL] / np.maximum(letters, 1),
            kinds[:, DIGIT] / characters, kinds[:, PUNCTUATION] / characters, kinds[:, SYMBOL] / characters,
            kinds[:, LINE] / some, again / some, distinct / some, short / some])


def shallow_tree(gap: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step for each cell of a grid of bins: the grid is cut ``depth`` times, each time
    where it explains most of the gaps, and each part steps by its mean gap."""
    step = np.full(gap.shape, gap.sum() / (weight.sum() + 1))
    if depth == 0:
        return step
    gains = []
    for axis in range(gap.ndim):
        others = tuple(a for a in range(gap.ndim) if a != axis)
        g, w = gap.sum(others).cumsum(), weight.sum(others).cumsum()
        gains += [(gain, axis, i + 1) for i, gain in enumerate((g ** 2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1))[:-1])]
    if not gains:
        return step
    _, axis, cut = max(gains)
    parts = zip(np.split(gap, [cut], axis), np.split(weight, [cut], axis))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in parts], axis)


class AdditiveModel:
    """A lookup table for each feature and each chosen pair of features."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        """Learn from rows of features and labels from 0 to 1. Without rows, or with one
        label only, every text gets the labels' mean (no rows: one half)."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        cuts = lambda bins: [np.unique(np.quantile(v, np.arange(1, bins) / bins)) for v in values.T] if len(values) else []
        self.edges, self.pair_edges = cuts(BINS), cuts(PAIR_BINS)
        self.tables, self.pairs = [], []
        if labels.min(initial=1) == labels.max(initial=0):
            return
        fine, coarse = self.bins(values, self.edges), self.bins(values, self.pair_edges)
        sizes = [len(e) + 1 for e in self.pair_edges]
        total = np.full(len(labels), self.base)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.boost(self.tables, fine, total, labels)
        gap, weight = self.gaps(total, labels)
        places = {(i, j): coarse[i] * sizes[j] + coarse[j] for i, j in combinations(range(len(sizes)), 2)}
        gain = {}
        for (i, j), place in places.items():
            grid = [np.bincount(place, x, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for x in (gap, weight)]
            gain[i, j] = float((shallow_tree(*grid, 2) * grid[0]).sum())
        chosen = sorted(sorted(gain, key=gain.get)[-PAIRS:])
        grids = [np.zeros((sizes[i], sizes[j])) for i, j in chosen]
        self.boost(grids, [places[pair] for pair in chosen], total, labels)
        self.pairs = list(zip(chosen, grids))

    @staticmethod
    def bins(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)]

    @staticmethod
    def gaps(total: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    def boost(self, tables: list[np.ndarray], places: list[np.ndarray], total: np.ndarray, labels: np.ndarray) -> None:
        for _ in range(ROUNDS):
            for table, place in zip(tables, places):
                gap, weight = (np.bincount(place, x, table.size).reshape(table.shape) for x in self.gaps(total, labels))
                step = STEP * shallow_tree(gap, weight, 2)
                table += step
                total += step.ravel()[place]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(values), self.base)
        for table, place in zip(self.tables, self.bins(values, self.edges)):
            total += table[place]
        coarse = self.bins(values, self.pair_edges)
        for (i, j), grid in self.pairs:
            total += grid[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_texts: int = 20_000) -> AdditiveModel:
    """A model of ``labels`` (0 or 1 by id), learned from about ``max_texts`` labelled
    documents at most, chosen by a hash of their ids.

    A document labelled more than once counts once, with the mean of its labels; of several
    documents with one id, one is used. Null ids and labels are ignored. Only features and
    labels of the chosen documents reach the driver."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label")).where("id is not null")
    share = max_texts / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < min(share, 1) * (1 << 32))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    tool = ship(docs.sparkSession, TextMeasures())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in byte_slices(batch, "text"):
                rows = pa.array(opened(tool)(data, edges).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), rows], ["id", "label", "features"])

    kind = sample.schema["id"].dataType.simpleString()
    measured = sample.mapInArrow(measure, f"id {kind}, label double, features array<double>")
    rows = measured.groupBy("id").agg(F.min("label").alias("label"), F.min("features").alias("features")).orderBy("id").collect()
    return AdditiveModel(np.array([r.features for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows]))


def score(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Every row with the chance, from 0 to 1, that its whole text is of good quality. Only
    the text is looked at; a null text is empty. A column named ``score_col`` is replaced."""
    tool = ship(docs.sparkSession, (TextMeasures(), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, model = opened(tool)
        for batch in batches:
            for part, data, edges in byte_slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model(measure(data, edges)))], [*part.schema.names, score_col])

    return add_columns(docs, run, {score_col: "double"})
