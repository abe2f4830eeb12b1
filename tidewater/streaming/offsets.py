"""Offset bookkeeping for topic consumers: ranges read, stored offsets, unread
records, restart positions and ledger commits. All are small aggregates over the
record and commit tables (one row per topic partition), so joins against them
broadcast a side whose size is bounded by the partition count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import sized_broadcast

# Topic partitions are counted in thousands at most; a larger side is shuffled.
PARTITION_ROW_LIMIT = 1_000_000


def offset_ranges(records: DataFrame) -> DataFrame:
    """From offset, exclusive until offset and record count per topic partition
    present in ``records`` (a batch, or a whole archived topic)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def stored_offsets(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): greatest commit time, ties by
    greatest offset. A later commit that went backwards still wins."""
    latest = commits.groupBy("group", "topic", "partition").agg(
        F.max(F.struct("committed_at", "next_offset")).alias("c")
    )
    return latest.select("group", "topic", "partition",
                         F.col("c.next_offset").alias("next_offset"),
                         F.col("c.committed_at").alias("committed_at"))


def group_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``(partition, stored)`` for one group and topic."""
    s = stored_offsets(commits.where((F.col("group") == group) & (F.col("topic") == topic)))
    return s.select("partition", F.col("next_offset").alias("stored"))


def unread(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Records at or beyond the group's stored offset of their partition; all
    records of a partition without one."""
    stored = sized_broadcast(group_offsets(commits, group, topic), PARTITION_ROW_LIMIT)
    joined = records.join(stored, "partition", "left")
    return joined.where(F.col("stored").isNull() | (F.col("offset") >= F.col("stored"))).drop("stored")


def recovery_offsets(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Start offset per live partition (one with records): ``max(stored or 0,
    earliest retained)``; when the group has no stored offset for any partition
    of the topic, every partition starts at its latest offset."""
    live = offset_ranges(records.where(F.col("topic") == topic)).select(
        "topic", "partition", F.col("from_offset").alias("earliest"), F.col("until_offset").alias("latest")
    )
    stored = group_offsets(commits, group, topic)
    joined = live.join(sized_broadcast(stored, PARTITION_ROW_LIMIT), "partition", "left")
    has_history = stored.limit(1).count() > 0
    if has_history:
        start = F.greatest(F.coalesce(F.col("stored"), F.lit(0)), F.col("earliest"))
    else:
        start = F.col("latest")
    return joined.select("topic", "partition", "earliest", "stored", start.alias("start_offset"))


def next_commits(records: DataFrame, commits: DataFrame, group: str, topic: str,
                 now: dt.datetime) -> DataFrame:
    """New ledger rows after processing every record of ``topic``: per partition
    with records or a stored offset, the greater of the stored offset and the last
    offset + 1. A stored offset is never lowered. The commit time is ``now``, or
    just after the newest commit if the clock lags behind it."""
    stored = group_offsets(commits, group, topic)
    upto = records.groupBy("partition").agg((F.max("offset") + 1).alias("upto"))
    both = upto.join(stored, "partition", "full_outer")
    newest = commits.agg(F.max("committed_at")).collect()[0][0]
    if newest is not None:
        now = max(now, newest.astimezone(dt.timezone.utc) + dt.timedelta(milliseconds=1))
    return both.select(
        F.lit(group).alias("group"),
        F.lit(topic).alias("topic"),
        "partition",
        F.greatest(F.col("stored"), F.col("upto")).alias("next_offset"),
        F.lit(now).cast("timestamp").alias("committed_at"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind on every partition of the topics it has commits for:
    its next offset, the partition's first and last offsets, the records still unread
    (offsets may have gaps, so records are counted), and whether its next offset has
    expired. Records meet only the stored offsets, one row per group and partition."""
    key = ["group", "topic", "partition"]
    stored = stored_offsets(commits).select(*key, "next_offset")
    live = offset_ranges(records)
    there = stored.select("group", "topic").distinct().join(live.select("topic", "partition"), "topic").select(*key)
    unread = records.select("topic", "partition", "offset").join(
        sized_broadcast(stored, PARTITION_ROW_LIMIT), ["topic", "partition"]
    ).where(F.col("offset") >= F.col("next_offset")).groupBy(*key).agg(F.count(F.lit(1)).alias("unread"))
    rows = there.unionByName(stored.select(*key)).distinct().join(stored, key, "left").join(
        live, ["topic", "partition"], "left").join(unread, key, "left")
    everything = F.when(F.col("next_offset").isNull(), F.col("records"))
    return rows.select(
        *key, "next_offset", F.col("from_offset").alias("earliest"), (F.col("until_offset") - 1).alias("last_offset"),
        F.coalesce("unread", everything, F.lit(0)).cast("bigint").alias("unread"),
        F.coalesce(F.col("next_offset") < F.col("from_offset"), F.lit(False)).alias("expired"),
    )
