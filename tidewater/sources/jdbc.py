"""Relational tables over JDBC. The caller supplies the connection URL and
properties (driver class, user, password); nothing is hard-coded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """A whole remote table, read over one connection in batches of ``fetch_size``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, properties=props)


def range_options(column: str, lo: int, hi: int, slices: int) -> dict[str, str]:
    """Options that split a read of ``lo <= column <= hi`` into ``slices`` parallel
    queries, one connection each."""
    return {
        "partitionColumn": column,
        "lowerBound": str(lo),
        "upperBound": str(hi + 1),
        "numPartitions": str(slices),
    }


def read_jdbc_range(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int,
                    slices: int, properties: dict | None = None) -> DataFrame:
    """Rows with ``lo <= column <= hi`` read in ``slices`` parallel slices.

    The bounds only decide how the key range is cut into slices - the first and last
    slices are open-ended - so the range itself is applied as a filter, which Spark
    pushes into each slice's query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in {**(properties or {}), **range_options(column, lo, hi, slices)}.items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(column).between(lo, hi))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1_000, connections: int | None = None) -> None:
    """Insert rows into a remote table, never replacing it: each partition opens
    its own connection and sends inserts in batches of ``batch_size``.
    ``connections`` caps the number of partitions (and so of connections)."""
    out = df.coalesce(connections) if connections else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=props)
