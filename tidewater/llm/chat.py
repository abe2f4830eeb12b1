"""Chat formatting at token level.

A turn becomes ``[INST]role[/INST]text</s>``. Role and text are encoded apart from each
other and from the control strings, which are reserved ids, so nothing a text says can
produce one. Control strings spelt out in a text are escaped as well, so the formatted
text can be read back too."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import opened, ship, slices

CONTROLS = ("[INST]", "[/INST]", "</s>")
SPELT = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string; strings that already look
    escaped get one more."""
    return SPELT.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return SPELT.sub(lambda m: m[1] + m[2][1:] + m[3], text)


class ChatCodec:
    """Formats turns as token ids with a loss mask, and reads them back. ``ranks`` is the
    content of a byte-level vocabulary file of base64 tokens and their ids."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.start, self.named, self.end = (max(self.ranks.values()) + 1 + i for i in range(len(CONTROLS)))
        self.encoding: tiktoken.Encoding | None = None

    def __getstate__(self):
        return self.__dict__ | {"encoding": None}

    def _encoding(self) -> tiktoken.Encoding:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self.encoding

    def turns(self, roles: list[str], texts: list[str], trained: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all turns end to end, the end of each turn, and the loss mask, which
        covers the text of the ``trained`` role. Each text under the mask adds 1 where it
        begins and takes it away where it ends; the running sum is the mask."""
        encode = self._encoding().encode_ordinary
        names = {r: encode(escape(r)) for r in set(roles)}
        parts = [([self.start, *names[r], self.named], encode(escape(t)), [self.end]) for r, t in zip(roles, texts)]
        ids = np.fromiter(chain.from_iterable(chain.from_iterable(parts)), np.int32)
        ends = np.cumsum([len(p) for part in parts for p in part]).reshape(-1, 3)
        loss = np.array([r == trained for r in roles])
        step = np.zeros(len(ids) + 1, np.int32)
        np.add.at(step, ends[loss, 0], 1)
        np.add.at(step, ends[loss, 1], -1)
        return ids, ends[:, 2], np.cumsum(step[:-1]).astype(bool)

    def text(self, ids: np.ndarray) -> str:
        """Formatted text of ids without reserved ones."""
        return self._encoding().decode_bytes(ids.tolist()).decode()

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the loss mask, and length of the formatted text of one turn."""
        named = int(np.flatnonzero(ids == self.named)[0])
        if ids[0] != self.start or ids[-1] != self.end:
            raise ValueError("not a formatted turn")
        role, text = self.text(ids[1:named]), self.text(ids[named + 1:-1])
        return unescape(role), unescape(text), unescape(self.text(ids[mask])), sum(map(len, CONTROLS)) + len(role) + len(text)


def format_turns(turns: DataFrame, codec: ChatCodec, role_col: str = "role", text_col: str = "text",
                 trained: str = "assistant") -> DataFrame:
    """Every row with ``token_ids`` and ``loss_mask`` (arrays of equal length) in place of
    role and text. A conversation is its rows' tokens in turn order; kept a row for each
    turn, a conversation of any length fits. A null role or text counts as empty. Columns
    that already have one of the new names are replaced."""
    shared = ship(turns.sparkSession, codec)
    kept = [c for c in turns.columns if c not in (role_col, text_col, "token_ids", "loss_mask")]
    rows = turns.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(role_col, F.lit("")).alias("__role"), F.col(text_col).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "__text"):
                ids, ends, mask = opened(shared).turns(part.column("__role").to_pylist(), texts, trained)
                at = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(at, pa.array(values)) for values in (ids, mask)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *lists], [*kept, "token_ids", "loss_mask"])

    empty = rows.drop("__role", "__text").withColumns(
        {"token_ids": F.lit(None).cast("array<int>"), "loss_mask": F.lit(None).cast("array<boolean>")})
    return rows.mapInArrow(run, empty.schema)


def conversation_digests(formatted: DataFrame, codec: ChatCodec, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What formatted conversations say when read back from their tokens: ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed of each turn), ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask, and ``formatted_chars``.

    Rows of a conversation stream through one task in turn order (null last, rows of equal
    turn by their tokens), each digested and let go, so a long conversation needs no more memory
    than a short one."""
    shared = ship(formatted.sparkSession, codec)
    rows = formatted.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), "token_ids", "loss_mask")
    rows = rows.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_last(), "token_ids")
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(done: list) -> pa.RecordBatch:
            cells = [[c, n, t.hexdigest(), k, s.hexdigest(), f] for c, n, t, k, s, f in done]
            return pa.RecordBatch.from_arrays([pa.array(x, kinds.get(n)) for n, x in zip(names, zip(*cells))], names)

        kinds, current, done = {}, None, []
        for batch in batches:
            kinds = {"conv": batch.column("conv").type}
            for conv, ids, mask in zip(batch.column("conv").to_pylist(), batch.column("token_ids"), batch.column("loss_mask")):
                if current is None or current[0] != conv:
                    done += [current] if current else []
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, loss, chars = opened(shared).read(ids.values.to_numpy(), ids_mask(mask))
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += chars
            if done:
                yield result(done)
                done = []
        if current:
            yield result([current])

    def ids_mask(mask: pa.Scalar) -> np.ndarray:
        return mask.values.to_numpy(zero_copy_only=False)

    kind = rows.schema["conv"].dataType.simpleString()
    made = rows.mapInArrow(run, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return made.withColumnRenamed("conv", conv_col)
