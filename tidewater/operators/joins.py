"""Joins: size-checked broadcast lookups, enrichment with match counts, cogroup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest lookup side, in rows and in bytes of text, that is shipped whole to every task.
# Beyond it the join falls back to a shuffled join, which adaptive execution can split on skew.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def fits_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether a count proves that ``side`` has at most ``max_rows`` rows and ``max_bytes``
    bytes in its text and binary columns."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in side.schema if isinstance(f.dataType, (StringType, BinaryType))]
    rows, size = side.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0).cast("long")))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for broadcast only when it ``fits_broadcast``; otherwise returned
    unmarked so the planner shuffles it.

    Use it on lookup sides whose source is small but not fixed (dictionaries,
    per-partition summaries). Nothing is kept in the session's cache, so a later call
    sees what the source files hold by then.
    """
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side


def lookup_left(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                value_cols: list[str], max_lookup_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach lookup values to every fact row, null on a miss.

    ``lookup`` must hold one row per key (deduplicate it first, for example with
    ``max_by``), so each fact row gives exactly one output row.
    """
    side = lookup.select(F.col(lookup_key).alias("__lookup_key"), *value_cols)
    side = sized_broadcast(side, max_lookup_rows)
    joined = facts.join(side, facts[fact_key] == side["__lookup_key"], "left")
    return joined.drop("__lookup_key")


def name_found(name: Column, empty_is_miss: bool = True) -> Column:
    """Whether a looked-up name counts as a hit. In batch enrichment an empty name is
    a miss; in the stream metrics only a missing (null) name is."""
    if empty_is_miss:
        return name.isNotNull() & (name != "")
    return name.isNotNull()


def observe_matches(joined: DataFrame, found: Column, name: str = "matches") -> tuple[DataFrame, Observation]:
    """Count hits and misses of a left-joined frame as a side result of whatever
    action next runs over it (for example the write of the enriched rows)."""
    obs = Observation(name)
    hit = F.coalesce(found, F.lit(False))
    observed = joined.observe(
        obs,
        F.count_if(hit).alias("hits"),
        F.count_if(~hit).alias("misses"),
    )
    return observed, obs


def match_totals(joined: DataFrame, found: Column) -> DataFrame:
    """Hit and miss totals of a left-joined frame as a one-row DataFrame."""
    hit = F.coalesce(found, F.lit(False))
    return joined.agg(
        F.count_if(hit).cast("bigint").alias("hits"),
        F.count_if(~hit).cast("bigint").alias("misses"),
    )


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """For each key on either side, the sorted value lists of both sides.

    Each side is first reduced to counts per (key, value), combined map-side, so a
    key with very many rows but few distinct values sends only those few rows to
    the reducer. The two count tables are tagged, unioned and grouped once on the
    key; the lists are expanded from the counts. An absent side gives an empty
    array, never null; null values are dropped.
    """
    from tidewater.operators.aggregates import expand_sorted

    def counted(df: DataFrame, value: str) -> DataFrame:
        kept = df.where(F.col(value).isNotNull())
        pairs = kept.groupBy(key, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("w"))
        return pairs.select(key, F.struct("v", "w").alias("pair"))

    lt = counted(left, left_value).select(key, F.col("pair").alias("__l"), F.lit(None).alias("__r"))
    rt = counted(right, right_value).select(key, F.lit(None).alias("__l"), F.col("pair").alias("__r"))
    return lt.unionByName(rt).groupBy(key).agg(
        expand_sorted(F.collect_list("__l")).alias(left_name),
        expand_sorted(F.collect_list("__r")).alias(right_name),
    )
