"""Texts as one array of bytes per Arrow batch: cutting it into words, and checksums of
many spans at once, without a loop over rows or words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, unless one text has more.
SLICE_BYTES = 1_000_000
SPACE = 32
SPANS = 4096  # spans worked on at once, so that the work stays in the cache


def byte_slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A batch cut into row ranges of bounded size, each with the UTF-8 bytes of its texts
    laid end to end (null: empty), and the positions between the texts, both ends included."""
    column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + SLICE_BYTES, "right")) - 1)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[start]:edges[end]]
        yield batch.slice(start, end - start), data, edges[start:end + 1] - edges[start]
        start = end


def lay_out_words(data: np.ndarray, edges: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts, each followed by one space; the positions of these spaces;
    and the number of words of each text. ``letters`` says for each byte what becomes of
    it, a space if it separates words."""
    spaced = np.insert(letters[data], edges[1:], SPACE)  # a space after each text
    blank = spaced == SPACE
    after_word = ~np.concatenate([[True], blank[:-1]])
    words = np.searchsorted(np.flatnonzero(blank & after_word), edges + np.arange(len(edges)))
    laid = spaced[~blank | after_word]
    return laid, np.flatnonzero(laid == SPACE), np.diff(words)


class SpanChecksums:
    """CRC-32 of many spans of a byte array at once.

    The checksum of a span is a constant of its length, exclusive-or what each byte adds at
    its distance from the end. Both are tables up to ``reach`` bytes; a longer span is
    folded, ``reach`` bytes at a time, the checksum so far counting as the first four bytes
    of the next block."""

    def __init__(self, reach: int = 64):
        self.reach = reach
        zeros = [zlib.crc32(bytes(n)) for n in range(reach + 1)]
        self.of_length = np.array(zeros, np.uint32)
        self.added = np.array([zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d + 1] for d in range(reach) for b in range(256)], np.uint32)

    def combined(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What the bytes of each span add, for spans of 1 to ``reach`` bytes."""
        found = np.zeros(len(starts), np.uint32)
        for i in range(0, len(starts), SPANS):
            first, last = starts[i:i + SPANS], ends[i:i + SPANS] - 1
            sizes = last - first + 1
            stops = np.cumsum(sizes)
            from_end = np.repeat(stops - 1, sizes) - np.arange(stops[-1])
            values = data[np.repeat(last, sizes) - from_end]
            found[i:i + SPANS] = np.bitwise_xor.reduceat(self.added[from_end << 8 | values], stops - sizes)
        return found

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The checksum of each span; no span is empty."""
        here = starts + (ends - starts - 1) % self.reach + 1  # end of the first block
        found = self.of_length[here - starts] ^ self.combined(data, starts, here)
        rows = np.flatnonzero(here < ends)
        while rows.size:
            state = ~found[rows]
            for i in range(4):
                found[rows] = (found[rows] if i else np.uint32(0)) ^ self.added[(self.reach - 1 - i) << 8 | (state >> np.uint32(8 * i) & np.uint32(255))]
            found[rows] = ~(found[rows] ^ self.combined(data, here[rows], here[rows] + self.reach))
            here[rows] += self.reach
            rows = rows[here[rows] < ends[rows]]
        return found
