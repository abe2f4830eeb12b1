"""Tables built from literal values or integer ranges, in a chosen number of slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def integer_range(spark: SparkSession, start: int, end: int, slices: int | None = None,
                  name: str = "value") -> DataFrame:
    """``start <= value < end`` as a one-column table spread over ``slices``
    partitions; generated on the executors, nothing passes through the driver."""
    return spark.range(start, end, 1, slices).withColumnRenamed("id", name)


def from_values(spark: SparkSession, rows: list, schema: str, slices: int | None = None) -> DataFrame:
    """A small literal table (for lookups and examples) under a declared schema."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(slices) if slices else df
