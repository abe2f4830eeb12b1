"""User-defined aggregates: named aggregates callable from SQL, and mergeable
aggregates with an explicit buffer, partial step and finish step."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def register_mean_of_partials(spark: SparkSession, name: str = "mean_of_partials"):
    """Register ``name(partial_sum, partial_count)``: an aggregate that merges exact
    partial sums and counts into a double mean (null when the count is 0).

    Feed it partials computed by native aggregates (see ``mean_age_by_city``), so
    each group it sees has at most one row per slice."""

    def mean_of_partials(s: pd.Series, n: pd.Series) -> float | None:
        total = sum((Decimal(x) for x in s.dropna()), Decimal(0))
        count = int(n.fillna(0).sum())
        return float(total) / count if count else None

    udf = pandas_udf(mean_of_partials, "double")
    spark.udf.register(name, udf)
    return udf


def register_long_mean(spark: SparkSession, name: str = "long_mean"):
    """Register ``name(long_column)``: the mean of a long column as a double with an
    exact sum, usable in SQL text. Each group's values reach one Python call, so use
    it on bounded groups; for large groups use partials and ``mean_of_partials``."""

    def long_mean(v: pd.Series) -> float | None:
        vals = v.dropna()
        return float(sum(int(x) for x in vals)) / len(vals) if len(vals) else None

    udf = pandas_udf(long_mean, "double")
    spark.udf.register(name, udf)
    return udf


def exact_mean(df: DataFrame, value: str) -> DataFrame:
    """Mergeable mean: buffer ``(sum as decimal(38,0), count)``, merged by Spark
    across partitions (so the result does not depend on the split), finished as
    ``total / n`` (null when ``n`` is 0)."""
    buf = df.agg(
        F.coalesce(F.sum(F.col(value).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("total"),
        F.count(value).alias("n"),
    )
    return buf.select(
        F.col("total").cast("decimal(38,0)").alias("total"),
        "n",
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("avg_age"),
    )


def python_mergeable(df: DataFrame, keys: list[str], partial, merge, partial_schema: str,
                     result_schema: str) -> DataFrame:
    """A user aggregate written in pandas, in two phases like a combiner.

    ``partial(pdf)`` runs on each Arrow batch of each partition and returns one
    buffer row per key it saw (``partial_schema``, keys included); ``merge(pdf)``
    gets all buffer rows of one key and returns its result row(s)
    (``result_schema``). Only buffers are shuffled, so a key's merge sees at most one
    row per input batch, never the key's raw rows."""

    def partials(batches):
        for pdf in batches:
            if len(pdf):
                yield partial(pdf)

    buffers = df.mapInPandas(partials, partial_schema)
    return buffers.groupBy(*keys).applyInPandas(merge, result_schema)
