"""Connected components of a graph kept in Spark tables, and pairing of large groups in
bounded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result


def component_labels(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``) the smallest node it is
    connected with, as ``node`` and ``component``. Nodes without links do not appear.

    Each round points every node's neighbours at the smallest of them, first those above
    the node, then those below (star contraction), until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Minima are combined map-side,
    and each round is saved in the shared checkpoint folder."""
    stars = checkpoint_result(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        stars = checkpoint_result(below.where("a <> b").distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def paired_blocks(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """``members`` (one row per group and member) dealt into ``part`` so that any two
    members of a group meet in some part, and no part holds more than about twice
    ``block`` members.

    Members of a group fall into blocks by hash; each pair of blocks is a part, and each
    member goes to all parts of its block. A small group is a single part."""
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("__blocks"))
    own = F.pmod(F.xxhash64(member), F.col("__blocks")).cast("int")
    placed = members.join(sizes, group).withColumn("__own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    dealt = placed.withColumn("__other", other)
    part = F.xxhash64(group, F.least("__own", "__other"), F.greatest("__own", "__other"))
    return dealt.withColumn("part", part).drop("__own", "__other", "__blocks")
