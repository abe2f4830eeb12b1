"""Byte-pair encoding with word ends, and its decoding.

Each new word is first cut greedily into the longest vocabulary tokens. That guess is
the exact result if every token is what merging makes of its own bytes, which is checked
once for the vocabulary, and if no merge would cross a boundary between neighbours,
which is tested for all neighbouring pairs of a batch at once. Only words that fail are
merged step by step."""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordMemo, add_columns, opened, ship, slices

END = "</w>"
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next free character from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file of this kind: NFC, lower case, white
    space dropped, words split by the file's pattern, byte-level merges with ``</w>``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("expected a BPE vocabulary with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(*self.ids.values(), *self.special.values()))
        for token, i in chain(self.ids.items(), self.special.items()):
            self.tokens[i] = token
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # \s in the file means Unicode white space, without the separators U+001C-U+001F
        self.word_pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.letters = dict(enumerate(byte_letters()))
        self.symbols = np.zeros((2, 1 + max(map(ord, self.letters.values()))), np.int64)
        for letter in self.letters.values():
            self.symbols[:, ord(letter)] = self.ids[letter], self.ids[letter + END]

        n = len(self.tokens)
        self.left, self.right, self.born = (np.full(n, -1) for _ in range(3))
        pairs = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"]]
        for rank, (a, b, made) in enumerate(pairs):
            if max(self.born[a], self.born[b]) >= rank or self.born[made] >= 0:
                raise ValueError("merges must build each token once, from earlier ones")
            self.left[made], self.right[made], self.born[made] = a, b, rank
        table = np.array(pairs)
        keys = table[:, 0] * n + table[:, 1]
        self.merge_ranks = np.argsort(keys)
        self.merge_keys, self.merged = keys[self.merge_ranks], table[:, 2]

        self.inner, self.final = {}, {}
        for ends, own in ((False, self.inner), (True, self.final)):
            tokens = {t.removesuffix(END): i for t, i in self.ids.items() if t.endswith(END) == ends}
            own.update((t, i) for (t, i), ids in zip(tokens.items(), self.merge(list(tokens), ends)) if ids == [i])
        self.longest = max(map(len, self.final))
        self.reach: dict[str, int] = {}  # the longest token that begins with these two letters
        for token in self.inner:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.spelt = [t.encode() for t in self.tokens]
        self.memo = WordMemo(self.encode_words)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place in the merge list of each pair of tokens; NEVER if it is not there."""
        key = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)

    def merge(self, words: list[str], ends: bool = True) -> list[list[int]]:
        """Exact merging of words given in byte letters: in each word always the earliest
        merge in the list, all words side by side. A token takes part only in merges later
        than its own, so all places of a merge in a word are merged at once, from the left;
        only pairs beside them are looked up anew."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids, word = self.symbols[0][letters], np.repeat(np.arange(len(words)), sizes)
        if ends:
            last = np.cumsum(sizes) - 1
            ids[last] = self.symbols[1][letters[last]]
        def looked_up(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((after > at) & (word[after] == word[at]), self.ranks(ids[at], ids[after]), NEVER)

        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = looked_up(np.arange(len(ids)))
        while ids.size:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=ids.size))
            over = best == NEVER
            if over.any():
                done.append((word[over], ids[over]))
            at = np.flatnonzero((rank == best) & ~over)
            place = np.arange(len(at))  # of overlapping places every other one
            at = at[(place - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = ~over
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            beside = np.concatenate([moved, moved[moved > 0] - 1])
            rank[beside] = looked_up(beside)
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        stops = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        flat = ids[order].tolist()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]

    def guess(self, word: str) -> list[int]:
        """Greedy longest match, the last token being one that ends a word."""
        ids, at, n = [], 0, len(word)
        while n - at > self.longest or (last := self.final.get(word[at:])) is None:
            for stop in range(min(n - 1, at + self.reach.get(word[at:at + 2], 1)), at, -1):
                if (token := self.inner.get(word[at:stop])) is not None:
                    break
            ids.append(token)
            at = stop
        return [*ids, last]

    def boundary_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For neighbouring tokens a[i], b[i]: whether no merge crosses between them.

        While a is being built, the piece at its right end is, in turn, each node on the
        right edge of its merge tree; likewise b's left edge. A merge of two such nodes
        takes place if it comes before either is merged within its own token. When both
        are the same merge, the one further left goes first."""
        holds = np.ones(len(a), bool)
        x, x_ends = a, np.full(len(a), NEVER)
        while (live := np.flatnonzero(holds & (x >= 0))).size:
            y, y_ends, rows = b[live], np.full(live.size, NEVER), live
            while rows.size:
                rank = self.ranks(x[rows], y)
                crossed = (rank < x_ends[rows]) & (rank <= y_ends) & (rank < NEVER)
                holds[rows[crossed]] = False
                go = ~crossed & (self.left[y] >= 0)
                rows, y, y_ends = rows[go], self.left[y[go]], self.born[y[go]]
            x_ends = np.where(x >= 0, self.born[x], x_ends)
            x = np.where(x >= 0, self.right[x], x)
        return holds

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words as little-endian 32-bit integers."""
        words = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words]
        found = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        word = np.repeat(np.arange(len(found)), sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        holds = self.boundary_holds(pairs // len(self.tokens), pairs % len(self.tokens))[back]
        failed = np.unique(word[inside[~holds]]).tolist()
        for i, ids in zip(failed, self.merge([words[i] for i in failed])):
            found[i] = ids
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def normal(self, text: str) -> str:
        """NFC in lower case, which goes character by character: a capital sigma has one
        small form."""
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def split(self, text: str) -> list[str]:
        """The text's words under the file's pattern, which never reaches across white
        space. Runs of letters alone are words as they stand."""
        text = self.normal(text)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, not to the pattern
            return regex.findall(self.word_pattern, text)
        anywhere = regex.compile(self.word_pattern).findall
        ascii_only = re.compile(self.word_pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"\p{White_Space}", r"\s")).findall
        words: list[str] = []
        for run in text.split():
            if run.isalpha():
                words.append(run)
            else:
                words += ascii_only(run) if run.isascii() else anywhere(run)
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers. Special tokens spelt out in
        a text get their own ids."""
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        parts = [marks.split(t) if marks and any(s in t for s in self.special) else [t] for t in texts]
        ids = iter(self.memo.look_up([self.split(p) for ps in parts for p in ps[::2]]))
        return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(next(ids)) for i, p in enumerate(ps))
                for ps in parts]

    def decode(self, ids: bytes) -> bytes:
        """Text in UTF-8: the tokens joined by spaces, as this kind of vocabulary is
        decoded without a decoder of its own."""
        return b" ".join(map(self.spelt.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(path: str) -> WordBpe:
    """The tokenizer defined by a file that the session's driver can open."""
    with open(path, encoding="utf-8") as f:
        return WordBpe(f.read())


def encode(docs: DataFrame, codec: WordBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Every row with its text's token ids (an array of integers). A null or empty text
    has no ids. An existing column named ``ids_col`` is replaced; others pass through."""
    shared = ship(docs.sparkSession, codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text_col):
                ids = opened(shared).encode(texts)
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids_col])

    return add_columns(docs, run, {ids_col: "array<int>"})


def round_trip(docs: DataFrame, codec: WordBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids again, and report both by digest: ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers) and ``decoded_sha256``.
    A null text counts as empty."""
    shared = ship(docs.sparkSession, codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids = opened(shared).encode(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                    pa.array([hashlib.sha256(opened(shared).decode(i)).hexdigest() for i in ids]),
                ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return made.withColumnRenamed("id", id_col)
