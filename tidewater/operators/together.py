"""Which items are found together: for each item, the others that share the most groups with it."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import sized_broadcast
from tidewater.operators.layout import checkpoint_result
from tidewater.operators.ranking import global_positions, top_n_per_group

# Most counts that a task holds at once.
COUNTS_AT_ONCE = 1 << 24
# Items that are dealt, or pairs that are counted, in one step.
STEP = 1 << 18


def most_together(held: DataFrame, group: str, item: str, partners: int, at_once: int = 1024) -> DataFrame:
    """For each item, the ``partners`` others found in the most of the same groups, as
    ``item``, ``rank``, ``other`` and ``groups``; ties go to the smaller item. ``held`` has a
    row for each item of a group; repeated rows change nothing.

    Pairs are never sent between tasks. The items are dealt into blocks; a task gets what the
    groups hold of two blocks, as packed numbers, and counts all pairs between the two in
    memory. It holds as many counts as ``at_once`` items have with all others."""
    rows = checkpoint_result(held.groupBy(item).agg(F.count(F.lit(1)).alias("n")))
    items, most = rows.agg(F.count(F.lit(1)), F.max("n")).first()
    # numbers are in the order of names, so that the smaller one wins a tie
    numbered = global_positions(rows.select(item), [F.asc(item)], "id")
    ids = sized_broadcast(numbered.select(item, (F.col("id") - 1).cast("int").alias("id")))
    sets = held.join(ids, item).groupBy(group).agg(F.array_sort(F.collect_set("id")).alias("items")).where(F.size("items") > 1)

    blocks = -(-items // max(1, isqrt(min(at_once * items, COUNTS_AT_ONCE))))
    size = -(-items // max(1, blocks))
    dealt = sets.select("items").mapInArrow(dealer(blocks, size), "blocks long, items array<smallint>")
    counter = pair_counter(blocks, size, partners, np.int32 if (most or 0) < 1 << 31 else np.int64)
    counted = dealt.groupBy("blocks").applyInArrow(counter, "id int, with int, n long")

    best = top_n_per_group(counted, ["id"], [F.desc("n"), F.asc("with")], partners)
    named = best.join(ids.select(F.col("id").alias("with"), F.col(item).alias("other")), "with")
    return named.join(ids, "id").select(item, "rank", "other", F.col("n").alias("groups"))


def spans(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``begin`` up to its ``end``, and which of the spans each is from."""
    sizes = end - begin
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)


def steps(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of about ``STEP`` in all, or of one element."""
    total = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(total, np.arange(STEP, total[-1], STEP), side="right")) if len(sizes) else []
    for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
        if first < last:
            yield slice(first, last)


def dealer(blocks: int, size: int):
    """A function that deals sorted sets of ``items`` to pairs of blocks. Item i is number
    i // blocks of block i % blocks. A row has, for one pair of blocks, what many sets hold of
    both: the first block's numbers, then the second's plus ``size``. The first number x of
    each set is written as ~x."""

    def deal(sizes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        key = np.repeat(np.arange(len(sizes)), sizes) * blocks + values % blocks
        order = np.argsort(key, kind="stable")
        key, numbers = key[order], values[order] // blocks
        begin = np.flatnonzero(np.diff(key, prepend=-1))  # of what a set holds of a block
        end = np.append(begin[1:], len(key))
        owner, block = np.divmod(key[begin], blocks)
        second, first = spans(np.arange(len(begin)), np.searchsorted(owner, owner, side="right"))
        useful = (first != second) | (end - begin > 1)[first]
        first, second = first[useful], second[useful]
        pair = block[first] * blocks + block[second]
        order = np.argsort(pair, kind="stable")
        pair, first, second = pair[order], first[order], second[order]
        ends = np.stack([end[first], np.where(first == second, begin[second], end[second])], axis=1)
        places, part = spans(np.stack([begin[first], begin[second]], axis=1).ravel(), ends.ravel())
        packed = (numbers[places] + part % 2 * size).astype(np.int16)
        starts = np.flatnonzero(np.diff(part // 2, prepend=-1))
        packed[starts] = ~packed[starts]
        rows = np.flatnonzero(np.diff(pair, prepend=-1))
        offsets = pa.array(np.append(starts[rows], len(packed)), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(pair[rows], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(packed))], ["blocks", "items"])

    def deal_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            offsets, values = lists.offsets.to_numpy().astype(np.int64), lists.flatten().to_numpy().astype(np.int64)
            offsets = offsets - offsets[0]
            for some in steps(np.diff(offsets)):
                yield deal(np.diff(offsets[some.start:some.stop + 1]), values[offsets[some.start]:offsets[some.stop]])

    return deal_all


def pair_counter(blocks: int, size: int, partners: int, kind: type):
    """A function that counts, for a pair of blocks, the sets that their items share, and
    returns what can be among an item's best ``partners``."""

    def add(counts: np.ndarray, values: np.ndarray, same: bool) -> None:
        """Count the pairs of the sets in one row of ``dealer``."""
        starts = np.flatnonzero(values < 0)
        numbers = np.where(values < 0, ~values, values).astype(np.int64)
        ends = np.append(starts[1:], len(values))
        owner = np.repeat(np.arange(len(starts)), ends - starts)
        ones = np.arange(len(values)) if same else np.flatnonzero(numbers < size)
        begin = ones + 1 if same else (starts + np.bincount(owner[ones], minlength=len(starts)))[owner[ones]]
        end = ends[owner[ones]]
        for some in steps(end - begin):
            others, one = spans(begin[some], end[some])
            np.add.at(counts, numbers[ones[some]][one] * size + numbers[others] % size, kind(1))

    def best(counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The highest counts of each row, with row and column; ties go to the first column."""
        counts, rows = counts.copy(), np.arange(len(counts))
        for _ in range(min(partners, counts.shape[1])):
            at = counts.argmax(axis=1)
            n = counts[rows, at]
            counts[rows, at] = 0
            yield rows[n > 0], at[n > 0], n[n > 0]

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = divmod(key[0].as_py(), blocks)
        counts = np.zeros((size, size), kind)
        for batch in batches:
            for row in batch.column(batch.schema.get_field_index("items")):
                add(counts.reshape(-1), row.values.to_numpy(), first == second)
        both = [(first, first, counts + counts.T)] if first == second else [(first, second, counts), (second, first, counts.T)]
        for own, other, table in both:
            for one, at, n in best(table):
                columns = [pa.array(one * blocks + own, pa.int32()), pa.array(at * blocks + other, pa.int32()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "with", "n"])

    return count
