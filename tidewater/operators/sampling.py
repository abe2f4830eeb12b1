"""Sampling whose choice depends only on the data and a seed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement.

    The decision is a seeded 64-bit hash of the row's values mapped to [0, 1), so it
    depends on neither partitioning nor row order and needs no shuffle: the sample
    is a filter fused into the scan. Every output row is an input row and appears at
    most as often as in the input (identical rows share one decision).
    ``fraction >= 1`` keeps everything.
    """
    if fraction >= 1:
        return df
    return df.where(_chance(df, seed) < F.lit(float(fraction)))


def _chance(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) that a row's values and the seed decide."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stable_redraw(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw each row a Poisson(``fraction``) number of times, with replacement.

    Like ``stable_sample`` it depends only on the rows and the seed and needs no shuffle:
    a row is repeated once for each cumulative Poisson probability that its hash reaches.
    ``fraction`` may be at most 100."""
    if not 0 <= fraction <= 100:
        raise ValueError("fraction must lie between 0 and 100")
    reached, term, below = [], math.exp(-fraction), 0.0
    while below + term < 1 and term > 0 and len(reached) < 1000:
        below += term
        reached.append(below)
        term *= fraction / len(reached)
    times = F.size(F.filter(F.array(*[F.lit(p) for p in reached]), lambda p: p <= F.col("__chance"))) if reached else F.lit(0)
    drawn = df.withColumn("__chance", _chance(df, seed)).withColumn("__times", times)
    return drawn.withColumn("__times", F.explode(F.array_repeat(F.lit(0), F.col("__times")))).drop("__chance", "__times")


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Seeded sample. Without replacement the layout-independent ``stable_sample`` is
    used, with replacement ``stable_redraw``."""
    return stable_redraw(df, fraction, seed) if with_replacement else stable_sample(df, fraction, seed)
