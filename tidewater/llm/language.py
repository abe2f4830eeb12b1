"""Language identification by word pieces, summed over all ways to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum, over all its segmentations, of the product of its pieces'
probabilities, which a forward pass over the word's characters gives without listing
them. A text's probability is the product over its words."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordMemo, add_columns, opened, ship, slices
from tidewater.operators.joins import sized_broadcast

UNDETERMINED = "und"
# Probability of a character that no piece holds, and added count of each piece.
STRANGE, SMOOTHING = 1e-7, 0.1
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
GROUP_CHARS = 40_000  # most characters scored side by side, unless one word has more


def letter_words(text: str) -> list[str]:
    """Words of a text in lower case, with all but their letters dropped."""
    words = []
    for run in text.lower().split():
        if not run.isalpha() and not (run := run.strip(string.punctuation)).isalpha():
            run = "".join(filter(str.isalpha, run))
        if run:
            words.append(run)
    return words


def substring_hashes(words: list[str], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size up to ``longest``: the hashes of all substrings of that size, over
    the words laid end to end, and which of them lie within one word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), list(map(len, words)))
    rolled = np.zeros(len(codes), np.uint64)
    for size in range(1, min(longest, len(codes)) + 1):
        rolled = rolled[:len(codes) - size + 1] * ODD[0] + codes[size - 1:] + np.uint64(1)
        spread = (rolled ^ (rolled >> np.uint64(31))) * ODD[1]
        yield size, spread ^ (spread >> np.uint64(29)), word[size - 1:] == word[:len(codes) - size + 1]


class PieceModel:
    """Piece probabilities of each language: ``table`` has a row for each piece and a
    column for each language."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray):
        self.longest = max(map(len, pieces))
        self.languages = languages
        self.table = np.vstack([table, np.full(table.shape[1], STRANGE), np.zeros(table.shape[1])])
        sizes = np.array(list(map(len, pieces)))
        starts = np.cumsum(sizes) - sizes
        hashes = np.zeros(len(pieces), np.uint64)
        for size, found, _ in substring_hashes(pieces, self.longest):
            hashes[sizes == size] = found[starts[sizes == size]]
        self.piece = np.argsort(hashes)
        self.hashes = hashes[self.piece]
        self.likely = np.zeros(1 << 20, bool)  # whether any piece's hash begins with these 20 bits
        self.likely[self.hashes >> np.uint64(44)] = True
        self.memo = WordMemo(self.score_rows)

    def matches(self, words: list[str]) -> np.ndarray:
        """Row of the piece that ends at each position with each length, by (word, end,
        length - 1). The last row of the table, all zero, stands for no piece."""
        sizes = np.array(list(map(len, words)))
        found = np.full((len(words), sizes.max(), self.longest), len(self.table) - 1, np.int32)
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found[word, place, 0] = len(self.table) - 2
        for size, hashes, inside in substring_hashes(words, self.longest):
            start = np.flatnonzero(self.likely[hashes >> np.uint64(44)] & inside)
            at = np.minimum(np.searchsorted(self.hashes, hashes[start]), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes[start]
            end = start[hit] + size - 1
            found[word[end], place[end], size - 1] = self.piece[at[hit]]
        return found

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over its segmentations."""
        found, ends = self.matches(words), np.array(list(map(len, words)))
        n, length, longest = found.shape
        sums = np.zeros((length + 1, n, self.table.shape[1]))  # by characters covered
        sums[0] = 1.0
        scale, result = np.zeros_like(sums[0]), np.zeros_like(sums[0])
        for end in range(1, length + 1):
            for size in range(min(end, longest)):
                sums[end] += sums[end - 1 - size] * self.table[found[:, end - 1, size]]
            over = ends == end
            result[over] = np.log(np.maximum(sums[end, over], 1e-300)) + scale[over]
            if end % 8 == 0:  # keep what later steps read within range
                window = sums[max(0, end + 1 - longest):end + 1]
                peak = np.maximum(window.max(0), 1e-300)
                window /= peak
                scale += np.log(peak)
        return result

    def score_words(self, words: list[str]) -> np.ndarray:
        """``forward`` in groups of words of similar length and bounded total size."""
        scores = np.zeros((len(words), self.table.shape[1]))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order:
            size = max(1, GROUP_CHARS // len(words[order[-1]]))
            rows, order = order[-size:], order[:-size]
            scores[rows] = self.forward([words[i] for i in rows])
        return scores

    def score_rows(self, words: list[str]) -> list[bytes]:
        """For each word its log probabilities, as doubles."""
        rows = self.score_words(["▁" + w for w in words]).tobytes()
        size = len(rows) // len(words)
        return [rows[i:i + size] for i in range(0, len(rows), size)]

    def piece_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of words that occur
        ``times`` times, under the first language's probabilities."""
        counts = np.zeros(len(self.table))
        for start in range(0, len(words), 512):
            group, n = words[start:start + 512], times[start:start + 512]
            found = self.matches(group)
            p = self.table[found, 0]
            size, length, longest = found.shape
            ends = np.array(list(map(len, group)))
            before, after = np.zeros((length + 1, size)), np.zeros((length + 1, size))
            before[0], after[ends, np.arange(size)] = 1.0, 1.0
            for end in range(length):
                for k in range(min(end + 1, longest)):
                    before[end + 1] += before[end - k] * p[:, end, k]
            for end in range(length - 1, -1, -1):
                for k in range(min(end + 1, longest)):
                    after[end - k] += after[end + 1] * p[:, end, k]
            whole = np.maximum(before[ends, np.arange(size)], 1e-300)
            for end in range(length):
                for k in range(min(end + 1, longest)):
                    uses = before[end - k] * p[:, end, k] * after[end + 1] / whole * n
                    counts += np.bincount(found[:, end, k], uses, len(counts))
        return counts[:-2]


def train(labelled: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_texts: int = 1000, max_letters: int = 40) -> PieceModel:
    """Piece probabilities from about ``max_texts`` texts of each language at most, chosen by
    a hash of their ids.

    Words are counted by language, then cut in all ways under equal piece probabilities;
    the expected uses of each piece, smoothed, give its probability. Words of more than
    ``max_letters`` letters are left out of training only. The model returned holds one
    number for each piece and language. Rows with a null text or language are not used."""
    spark = labelled.sparkSession
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    texts = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    shares = texts.groupBy("lang").agg((F.lit(float(max_texts)) / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sample = texts.join(sized_broadcast(shares), "lang").where(chance < F.col("share"))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = [(lang, word) for lang, text in zip(part.column("lang").to_pylist(), texts) for word in letter_words(text)]
                yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in words], pa.string()) for i in (0, 1)], ["lang", "word"])

    counted = sample.select("lang", "text").mapInArrow(words_of, "lang string, word string").where(
        F.length("word") <= max_letters).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    start = ship(spark, PieceModel(pieces, ["any"], np.full((len(pieces), 1), 1 / len(pieces))))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, n = np.array(batch.column("lang").to_pylist(), object), batch.column("n").to_numpy()
            words = np.array(["▁" + w for w in batch.column("word").to_pylist()], object)
            for lang in set(langs):
                counts = opened(start).piece_counts(words[langs == lang].tolist(), n[langs == lang])
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "piece", "n"])

    totals = counted.mapInArrow(expected, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.full((len(pieces), len(languages)), SMOOTHING)
    np.add.at(table, (totals["piece"].to_numpy(int), np.searchsorted(languages, totals["lang"])), totals["n"])
    return PieceModel(pieces, languages, table / table.sum(0))


def identify(docs: DataFrame, model: PieceModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Every row with its language, ``lang_out``, and ``score_out``, the language's share of the text's
    probability over all languages. Only the text is looked at. A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was learned.
    Columns that already have these names are replaced."""
    shared = ship(docs.sparkSession, model)

    def judged(tool: PieceModel, texts: list[str]) -> Iterator[tuple[str, float]]:
        if not tool.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        for rows in tool.memo.look_up(list(map(letter_words, texts))):
            total = np.frombuffer(b"".join(rows)).reshape(-1, len(tool.languages)).sum(0)
            if not rows:
                yield UNDETERMINED, 0.0
            else:
                best = int(np.argmax(total))
                yield tool.languages[best], float(1 / np.exp(total - total[best]).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text_col):
                picks, scores = zip(*judged(opened(shared), texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(picks, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, lang_out, score_out])

    return add_columns(docs, run, {lang_out: "string", score_out: "double"})
