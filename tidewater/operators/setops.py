"""Bag and set operations on rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b)


def subtract_keep_repeats(a: DataFrame, b: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every row of ``a`` whose key never occurs in ``b``; repeats in ``a`` are kept.

    ``b`` is reduced to its distinct keys first; that aggregation hashes on the same
    key as the anti join, so Spark reuses its shuffle. Keys compare null-safely.
    """
    cols = cols or a.columns
    keys = b.select(*cols).distinct()
    cond = [a[c].eqNullSafe(keys[c]) for c in cols]
    return a.join(keys, cond, "left_anti")
