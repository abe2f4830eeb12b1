"""Exact counts of active members by day, kept up to date delivery by delivery.

Every member (a device, a user) gets a number at its first appearance, and every day keeps
a bitmap of the numbers seen on it, cut into buckets of 32,768. A delivery adds to both
without reading earlier records: bitmaps of the same day are combined by OR, so repeated and
late records are counted once and on their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result
from tidewater.operators.ranking import global_positions
from tidewater.sources.keyed_table import KeyedTable


def combined_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("slot", "day", "bucket").agg(F.bitmap_or_agg("members").alias("members"))


def first_numbers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("member").agg(F.min("number").alias("number"))


class ActivityLog:
    """The numbers and bitmaps under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.numbers = KeyedTable(spark, f"{path}/numbers", "member string, number long", "member", first_numbers)
        # ``slot`` is day and bucket as text, the order in which bitmaps are stored
        self.days = KeyedTable(spark, f"{path}/days", "slot string, day date, bucket long, members binary", "slot", combined_bitmaps, rows_per_file=20_000)

    def add(self, records: DataFrame) -> None:
        """Add a delivery: ``member`` and ``day``; rows with a null are ignored. A delivery
        that failed half way can be added again."""
        seen = checkpoint_result(records.select(F.col("member").cast("string"), "day").dropna().distinct())
        known = self.numbers.read()
        new = seen.select("member").distinct().join(known, "member", "left_anti")
        taken = known.agg(F.max("number")).first()[0] or 0
        self.numbers.merge(global_positions(new, [F.asc("member")], "number").withColumn("number", F.col("number") + taken))
        numbered = seen.join(self.numbers.read(), "member").withColumn("bucket", F.bitmap_bucket_number("number"))
        bitmaps = numbered.groupBy("day", "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
        slot = F.concat_ws("/", F.col("day").cast("string"), F.lpad(F.col("bucket").cast("string"), 12, "0"))
        self.days.merge(bitmaps.select(slot.alias("slot"), "day", "bucket", "members"))

    def report(self, window_days: int = 7) -> DataFrame:
        """For each day with an active member: ``active`` on it, ``active_7d`` in the
        ``window_days`` up to it, and ``so_far``, on it or earlier."""
        maps = self.days.read().select("day", "bucket", "members")
        count = F.sum(F.bitmap_count("members"))
        active = maps.groupBy("day").agg(count.alias("active"))
        later = maps.withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(window_days - 1)), lambda n: F.date_add("day", n))))
        recent = later.groupBy("day", "bucket").agg(F.bitmap_or_agg("members").alias("members")).groupBy("day").agg(count.alias("active_7d"))
        by_bucket = Window.partitionBy("bucket").orderBy("day")
        ever = maps.withColumn("ever", F.bitmap_count(F.bitmap_or_agg("members").over(by_bucket)))
        added = ever.groupBy("day", "bucket").agg(F.max("ever").alias("ever")).withColumn("added", F.col("ever") - F.coalesce(F.lag("ever").over(by_bucket), F.lit(0)))
        total = added.groupBy("day").agg(F.sum("added").alias("added")).withColumn("so_far", F.sum("added").over(Window.orderBy("day"))).drop("added")
        return active.join(recent, "day").join(total, "day")
