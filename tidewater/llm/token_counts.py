"""Token counts under greedy longest-match word pieces, without building the pieces.

The vocabulary becomes a trie whose nodes carry a failure link and the number of pieces
that are complete when the link is followed, so a word is counted in one pass over its
characters, never going back."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordMemo, opened, ship, slices

WORD, REST = 0, 1  # the nodes at which a word, and the rest of a word, begin


class PieceCounter:
    """Counts pieces of words. ``first`` are the pieces that may begin a word, ``later``
    those that may continue one."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.step: dict[tuple[int, str], int] = {}
        self.link: list[int | None] = [None, None]
        self.popped = [0, 0]
        whole = [False, False]
        for root, pieces in ((WORD, first), (REST, later)):
            for piece in pieces:
                node = root
                for c in piece:
                    if (after := self.step.get((node, c))) is None:
                        after = self.step[node, c] = len(self.link)
                        self.link.append(None)
                        self.popped.append(0)
                        whole.append(False)
                    node = after
                whole[node] |= node > REST
        below: dict[int, list[tuple[str, int]]] = {}
        for (node, c), after in self.step.items():
            below.setdefault(node, []).append((c, after))
        todo = deque([WORD, REST])
        while todo:
            node = todo.popleft()
            for c, after in below.get(node, ()):
                todo.append(after)
                if whole[after]:
                    self.link[after], self.popped[after] = REST, 1
                    continue
                back, popped = self.link[node], self.popped[node]
                while back is not None and (back, c) not in self.step:
                    popped += self.popped[back]
                    back = self.link[back]
                if back is not None:
                    self.link[after], self.popped[after] = self.step[back, c], popped
        self.memo = WordMemo(lambda words: [self.count(w) for w in words])

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if no sequence of longest matches covers it."""
        node, n = WORD, 0
        for c in word:
            while (after := self.step.get((node, c))) is None:
                if self.link[node] is None:
                    return 0
                n += self.popped[node]
                node = self.link[node]
            node = after
        while node != REST:
            if self.link[node] is None:
                return 0
            n += self.popped[node]
            node = self.link[node]
        return n


def marked_pieces(pieces: Iterable[str], mark: str = "▁") -> PieceCounter:
    """A counter for a vocabulary that marks the pieces which begin a word."""
    pieces = list(pieces)
    return PieceCounter([p[len(mark):] for p in pieces if p.startswith(mark) and p != mark],
                        [p for p in pieces if p and not p.startswith(mark)])


def count_tokens(docs: DataFrame, counter: PieceCounter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_words`` (split at white space), ``n_unknown`` words that the
    vocabulary cannot cover, and ``n_tokens``: the pieces of all words, one for each
    unknown word. A null or empty text counts 0 throughout."""
    shared = ship(docs.sparkSession, counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = [t.split() for t in texts]
                counts = opened(shared).memo.look_up(words)
                unknown = [c.count(0) for c in counts]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(map(len, words), pa.int64()), pa.array(unknown, pa.int64()),
                    pa.array([sum(c) + u for c, u in zip(counts, unknown)], pa.int64()),
                ], ["id", "n_words", "n_unknown", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"id {kind}, n_words long, n_unknown long, n_tokens long")
    return made.withColumnRenamed("id", id_col)
