"""Helpers shared by the operators that look at texts word by word in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are handled in slices of about this many characters, which bounds the memory a
# worker needs whatever the size of an Arrow batch.
SLICE_CHARS = 2_000_000


class WordMemo:
    """Values of words, computed in bulk when first seen. Remembers at most ``limit``
    words besides those of the current slice; when full it starts over."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 150_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __getstate__(self):
        return {"compute": self.compute, "limit": self.limit, "known": {}}

    def look_up(self, lists: list[list[str]]) -> list[list]:
        """The value of each word of each list. No value may be None."""
        found = [list(map(self.known.get, words)) for words in lists]
        partly = [i for i, values in enumerate(found) if None in values]
        new = list({w for i in partly for w, v in zip(lists[i], found[i]) if v is None})
        if new:
            made = dict(zip(new, self.compute(new)))
            if len(self.known) + len(made) > self.limit:
                self.known.clear()
            self.known.update(made)
            for i in partly:
                found[i] = [made[w] if v is None else v for w, v in zip(lists[i], found[i])]
        return found


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch cut into row ranges of bounded text length, each with its texts as
    strings (null: empty)."""
    start = chars = 0
    texts: list[str] = []
    for i, value in enumerate(batch.column(text)):
        texts.append(value.as_py() or "")
        chars += len(texts[-1])
        if chars >= SLICE_CHARS:
            yield batch.slice(start, i + 1 - start), texts
            start, chars, texts = i + 1, 0, []
    if texts:
        yield batch.slice(start), texts


def add_columns(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], made: dict[str, str]) -> DataFrame:
    """``df`` with the columns ``made`` (type by name), which ``run`` appends to its batches.
    Columns that already have these names are replaced. Others may have any name: Arrow maps
    refuse dots and backticks, so these are taken out on the way."""
    kept = df.drop(*made)
    plain = kept.toDF(*[f"column {i}" if set(c) & set(".`") else c for i, c in enumerate(kept.columns)])
    schema = plain.withColumns({name: F.lit(None).cast(kind) for name, kind in made.items()}).schema
    return plain.mapInArrow(run, schema).toDF(*kept.columns, *made)


def ship(spark: SparkSession, tool: object) -> Broadcast:
    """Send a tool (with its code) to every worker once; ``opened`` gives it back there."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(tool)])


def opened(shared: Broadcast):
    """The shipped tool, unpacked at its first use in a worker process, so whatever it
    remembers serves all later tasks of that process."""
    box = shared.value
    if len(box) == 1:
        box.append(cloudpickle.loads(box[0]))
    return box[1]
