"""Sorts, top-k, ranking within groups and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``order`` should end in a unique tie-break so the ranks are deterministic.
    Spark plans a per-partition group limit before the shuffle, so only ``n``
    rows per group and task cross the network even for a very large group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows under ``order`` with 1-based positions.

    ``orderBy`` then ``limit`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task; numbering those ``k`` rows needs no further shuffle.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Every row with its 1-based position in a global sort, without moving all rows
    into one task.

    The rows are range-partitioned and sorted, numbered within each partition, and
    materialised (checkpointed to the shared folder) so that a second pass sees the
    same layout. Per-partition counts - one row per partition, so their size is
    bounded by the partition count - give each partition its starting offset.
    """
    from tidewater.operators.layout import checkpoint_result

    ordered = checkpoint_result(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    local_index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    out = ordered.join(F.broadcast(offsets), "__pid").withColumn(
        pos_col, F.col("__off") + local_index + 1
    )
    return out.drop("__pid", "__mid", "__off")


def running_total(df: DataFrame, order: list[Column], value: str, total_col: str = "total") -> DataFrame:
    """Every row with the sum of ``value`` over all rows up to it in a global sort, without
    moving all rows into one task: totals within each range of the sort, plus those of the
    ranges before, one number for each range. ``order`` should end in a unique tie-break."""
    from tidewater.operators.layout import checkpoint_result

    ordered = checkpoint_result(df.orderBy(*order).withColumn("__range", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id()))
    sums = ordered.groupBy("__range").agg(F.sum(value).alias("__sum"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__range", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = F.sum(value).over(Window.partitionBy("__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, 0))
    return ordered.join(F.broadcast(offsets), "__range").withColumn(total_col, F.col("__before") + within).drop("__range", "__at", "__before")
