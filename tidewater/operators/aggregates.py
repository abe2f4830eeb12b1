"""Keyed aggregates. All of them are built from Spark's declarative aggregates, so
each runs as a map-side partial aggregate, one shuffle on the key and a final
merge: a hot key costs one partial row per task, never one oversized group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.joins import fits_broadcast
from tidewater.operators.layout import checkpoint_result
from tidewater.functions._cols import as_col


def group_count(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Rows per key; null is a key of its own and repeated rows count each time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def count_groups(df: DataFrame, cols: list[str], out: str = "n") -> DataFrame:
    """Exact number of distinct key values, where null counts as one more group.

    ``count(DISTINCT x)`` would drop the null group, so the keys are made distinct
    first (a partial-then-final aggregate) and then counted.
    """
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(out))


def frequent_values(df: DataFrame, col: str, share: float = 0.001) -> DataFrame:
    """The values that more than ``share`` of the rows hold, null left out, perhaps with
    some rarer ones. There are at most ``1 / share``, however large the table is."""
    found = df.where(F.col(col).isNotNull()).select(col).freqItems([col], share)
    return found.select(F.explode(f"{col}_freqItems").alias(col))


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, out: str,
                       log2_slots: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` count per key with a HyperLogLog sketch.

    The sketch has at most ``2 ** log2_slots`` slots per group (relative standard error
    under 1% at 14) and is merged across tasks, so memory does not grow with the number
    of distinct values. Small groups are counted nearly exactly. Values get a fixed
    first character, since the sketch skips empty strings.
    """
    marked = F.concat(F.lit("="), F.col(value).cast("string"))
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, log2_slots)), F.lit(0)).cast("double").alias(out))


def last_by_key(df: DataFrame, keys: list[str], value, order: list[Column], out: str) -> DataFrame:
    """Per key, the value of the row that sorts last under ``order`` (the struct of
    the order columns, nulls lowest)."""
    return df.groupBy(*keys).agg(F.max_by(as_col(value), F.struct(*order)).alias(out))


def first_by_key(df: DataFrame, keys: list[str], value, order: list[Column], out: str) -> DataFrame:
    """Per key, the value of the row that sorts first under ``order``."""
    return df.groupBy(*keys).agg(F.min_by(as_col(value), F.struct(*order)).alias(out))


def bucket_max_sum(df: DataFrame, key: str, bucket: Column, value: str, zero: int = 0,
                   out: str = "total") -> DataFrame:
    """Two-level aggregate: within each (key, bucket) the maximum value seeded with
    ``zero`` (nulls skipped; a bucket of only nulls gives ``zero``), then the sum of
    those maxima per key."""
    per_bucket = df.groupBy(key, bucket.alias("__bucket")).agg(
        F.greatest(F.lit(zero), F.max(value)).alias("__m")
    )
    return per_bucket.groupBy(key).agg(F.sum("__m").cast("bigint").alias(out))


def bucket_fold_sum(df: DataFrame, key: str, bucket: Column, value: str, zero: int = 0,
                    out: str = "total") -> DataFrame:
    """Fold per key whose zero value is added once per (key, bucket): the sum over
    buckets of ``zero + sum(values)``. With ``zero = 0`` this is the plain sum."""
    per_bucket = df.groupBy(key, bucket.alias("__bucket")).agg(
        (F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).alias("__f")
    )
    return per_bucket.groupBy(key).agg(F.sum("__f").cast("bigint").alias(out))


def integer_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """(sum, count) combiner per key and their integer quotient, truncated toward
    zero; ``n`` counts non-null values and the mean is null when ``n`` is 0."""
    agg = df.groupBy(key).agg(
        F.sum(value).cast("bigint").alias("total"),
        F.count(value).alias("n"),
    )
    return agg.withColumn(
        "mean", F.when(F.col("n") > 0, F.expr("total div n")).cast("bigint")
    )


def ordered_concat(values: Column, order: Column, sep: str = "") -> Column:
    """Aggregate expression: values concatenated in ``order`` with ``sep`` between."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def seeded_fold_strings(df: DataFrame, key: Column, bucket: Column, order: Column, value: Column,
                        seed: str, sep: str) -> DataFrame:
    """String fold per key: inside each bucket the seed followed by the values in
    ``order``; the buckets' parts are then joined with ``sep`` in bucket order."""
    parts = df.groupBy(key.alias("k"), bucket.alias("__bucket")).agg(
        F.concat(F.lit(seed), ordered_concat(value, order)).alias("__part")
    )
    return parts.groupBy("k").agg(ordered_concat(F.col("__part"), F.col("__bucket"), sep).alias("folded"))


def observed_sum(df: DataFrame, value: str, name: str = "sum") -> tuple[DataFrame, Observation]:
    """Attach a global long sum and a row count to the next action over ``df``.

    The sum is 0 when no value is present, like a long counter that was never added to.
    """
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.coalesce(F.sum(value).cast("bigint"), F.lit(0).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    return observed, obs


def counted_values(df: DataFrame, keys: list[str], value: str, count_col: str = "__w") -> DataFrame:
    """Occurrences of each (key, value), combined map-side: a key repeated millions
    of times with a few distinct values leaves each task as a few rows."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col))


def expand_sorted(pairs: Column) -> Column:
    """From an array of ``(v, w)`` structs, the ascending list of values with each
    value repeated ``w`` times (null values first)."""
    ordered = F.sort_array(pairs)
    return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["v"], p["w"].cast("int"))))


def sorted_multiset(df: DataFrame, keys: list[str], value: str, out: str, count_out: str | None = None) -> DataFrame:
    """Per key, every value in ascending order with repeats (nulls kept, first), and
    optionally the number of rows. Built from per-(key, value) counts, so only the
    distinct values of a key - not all its rows - meet in one task."""
    counted = counted_values(df, keys, value)
    aggs = [expand_sorted(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__w").alias("w")))).alias(out)]
    if count_out:
        aggs.append(F.sum("__w").alias(count_out))
    return counted.groupBy(*keys).agg(*aggs)


# Bits of a packed (time, value rank) long given to the rank; the time gets the
# 62 - PACK_BITS bits above it (non-negative times below 2**42, e.g. epoch
# milliseconds until the year 2109).
PACK_BITS = 20


def _value_ranks(df: DataFrame, value: str, time: str):
    """Dense ranks of the distinct values (code-point order, null first), or None
    when the values or times do not fit a packed long (too many values, a null,
    negative or too large time). The rank table has fewer than 2**PACK_BITS rows,
    checked by a count before it is numbered."""
    from pyspark.sql import Window

    values = df.groupBy(value).agg(
        F.min(time).alias("__tmin"), F.max(time).alias("__tmax"),
        F.count_if(F.col(time).isNull()).alias("__nulls"),
    ).persist()
    try:
        if not fits_broadcast(values.select(value), (1 << PACK_BITS) - 1):
            return None
        lo, hi, nulls = values.agg(F.min("__tmin"), F.max("__tmax"), F.sum("__nulls")).collect()[0]
        if nulls or (lo is not None and (lo < 0 or hi >= (1 << (62 - PACK_BITS)))):
            return None
        return checkpoint_result(values.select(
            F.col(value).alias("__v"),
            F.row_number().over(Window.orderBy(F.asc_nulls_first(value))).cast("bigint").alias("__r"),
        ))
    finally:
        values.unpersist()


def time_extremes(df: DataFrame, keys: list[str], time: str, value: str,
                  first: bool = True, last: bool = True) -> DataFrame:
    """Per key, the value and time of its earliest row (``first_<value>``,
    ``first_<time>``) and of its latest row (``last_...``); ties on time go to the
    smaller value for the earliest and the greater value for the latest, null
    lowest.

    Values are replaced by their rank in a small, size-checked lookup, and
    (time, rank) is packed into one long, so the per-key pick is a ``min``/``max``
    over a fixed-width buffer: a hash aggregate combined map-side, with no sort of
    the rows. When the values or times do not fit, the same result comes from a
    sort-based ``min``/``max`` over ``struct(time, value)``.
    """
    ranks = _value_ranks(df, value, time)
    picks = [(name, fn) for name, fn, wanted in (("first", F.min, first), ("last", F.max, last)) if wanted]
    if ranks is None:
        order = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
        res = df.groupBy(*keys).agg(*[fn(order).alias(f"__{name}") for name, fn in picks])
        return res.select(*keys, *[c for name, _ in picks for c in (
            F.col(f"__{name}.v").alias(f"{name}_{value}"), F.col(f"__{name}.t").alias(f"{name}_{time}"))])
    side = F.broadcast(ranks)
    packed = df.join(side, df[value].eqNullSafe(side["__v"])).select(
        *keys, (F.shiftleft(F.col(time).cast("bigint"), PACK_BITS) + F.col("__r")).alias("__p"))
    res = packed.groupBy(*keys).agg(*[fn("__p").alias(f"__{name}") for name, fn in picks])
    mask = (1 << PACK_BITS) - 1
    for name, _ in picks:
        lookup = F.broadcast(ranks.select(F.col("__r").alias(f"__r_{name}"), F.col("__v").alias(f"{name}_{value}")))
        res = res.withColumn(f"__r_{name}", F.col(f"__{name}").bitwiseAND(F.lit(mask))) \
            .withColumn(f"{name}_{time}", F.shiftright(F.col(f"__{name}"), PACK_BITS)) \
            .join(lookup, f"__r_{name}")
    return res.select(*keys, *[c for name, _ in picks for c in (f"{name}_{value}", f"{name}_{time}")])
