"""Data layout and reuse: partition tags, bucket routing, partition counts,
caching for several outputs, and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidewater.session import shared_dir


def tag_partition(df: DataFrame, col: str = "part") -> DataFrame:
    """Each row with the index of the partition holding it."""
    return df.withColumn(col, F.spark_partition_id())


def partition_arrays(df: DataFrame, value: str) -> DataFrame:
    """One array of values per non-empty partition, in partition order. Holds a
    whole partition in one row, so it suits inspection of small frames only."""
    tagged = df.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("__i"), value)
    return tagged.groupBy("part").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__i", value))), lambda s: s[value]).alias("values")
    )


def bucket_of(key, n: int, integral: bool = True):
    """Non-negative ``key mod n`` for integral keys (a hash first for any other
    type); a null key goes to bucket 0."""
    k = F.col(key) if isinstance(key, str) else key
    base = k if integral else F.hash(k)
    return F.coalesce(F.pmod(base, F.lit(n)), F.lit(0)).cast("int")


def with_bucket(df: DataFrame, key: str, n: int, col: str = "bucket") -> DataFrame:
    """Every row with its bucket (see ``bucket_of``)."""
    integral = isinstance(df.schema[key].dataType, IntegralType)
    return df.withColumn(col, bucket_of(key, n, integral))


def bucket_by_key(df: DataFrame, key: str, n: int, col: str = "bucket") -> DataFrame:
    """Assign every row a bucket by key and hash-partition on it, so each bucket
    lies in exactly one partition. Suits small frames or co-locating two sides on a
    few buckets; for large data use ``write_buckets``, which bounds task size."""
    return with_bucket(df, key, n, col).repartition(n, col)


def write_buckets(df: DataFrame, key: str, n: int, path: str, col: str = "bucket",
                  files_per_bucket: int | None = None, max_rows_per_file: int = 5_000_000) -> None:
    """Write rows into one folder per bucket (``<path>/bucket=<b>/``), so the rows of
    a bucket lie together on disk however large it is.

    Inside a bucket the rows are spread over ``files_per_bucket`` tasks by a hash of
    the whole row (default: the shuffle partition count divided by ``n``), and no
    file holds more than ``max_rows_per_file`` rows, so a bucket holding a third of
    the data is still written by many tasks."""
    spark = df.sparkSession
    spread = files_per_bucket or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n)
    b = with_bucket(df, key, n, col)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    (b.repartition(n * spread, F.col(col), salt)
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(col).parquet(path))


def coalesce_output(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions without a shuffle (neighbouring partitions are merged)."""
    return df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """An even round-robin reshuffle into ``n`` partitions."""
    return df.repartition(n)


def fan_out(df: DataFrame, *writers: Callable[[DataFrame], None]) -> None:
    """Compute ``df`` once and feed it to several writers: it is persisted (memory,
    spilling to disk) for the duration of the writes, then released."""
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's shared checkpoint folder and cut its
    lineage, so later stages and lost executors restart from the saved files."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
