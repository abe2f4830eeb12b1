"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each for one block of words. Slot i points at i times the golden
ratio, in whole numbers: i * step modulo the number of slots, with a step that has no factor
in common with it, so that every point is met once. The points are shared out among the
sources by their cumulative numbers of blocks; a source's slots then lie evenly in the mix.

Each source's rows are shuffled and laid end to end, starting over when the source runs out,
until its target is reached. That is cut into blocks, and the source's first slot plays its
first block, and so on."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result

WORD = r"[^\x20\x09-\x0D]+"
STEP = 100_000  # most blocks made from one row at once
# Most sources whose table is sent whole to every task; more are joined by a shuffle.
SMALL_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source: the given ones in turn, by source name, null last.
    ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))


def targets(sources: DataFrame, max_repeats: float = 3) -> DataFrame:
    """``sources`` (one row per source: source, source_size, weight) with ``target``.

    All sizes together are shared out by weight. No target exceeds ``max_repeats``
    times its source's size; what such a source cannot take is shared among the others
    by weight, until none is above its limit. Sources are ordered by the level at which
    they reach their limit, so the ones at their limit come first and the common level
    of the others follows from two running sums."""
    full = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = sources.withColumn("__full", full).withColumn("__level", level).withColumn("__place", F.row_number().over(order))
    free = F.col("__full") > F.col("__level") * F.col("weight")
    first = F.min(F.when(free, F.struct("__place", "__level"))).over(everything)
    target = F.least(F.col("__full"), F.coalesce(first["__level"] * F.col("weight"), F.col("__full")))
    return leveled.withColumn("target", F.when(F.col("__place") < F.coalesce(first["__place"], F.lit(1 << 30)), F.col("__full")).otherwise(target)
                              ).drop("__full", "__level", "__place")


def running_total(df: DataFrame, group: str, bucket: str, order: str, value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before each one in its group, in
    (bucket, order) order. Totals of buckets are summed apart from the rows inside
    them, so a group of any size is spread over as many tasks as it has buckets."""
    rows = df.withColumn("__v", value)
    inside = Window.partitionBy(group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, bucket).agg(F.sum("__v").alias("__s"))
    offsets = sums.select(group, bucket, F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__o"))
    counted = rows.withColumn("__i", F.coalesce(F.sum("__v").over(inside), F.lit(0)))
    return counted.join(offsets, [group, bucket]).withColumn(name, F.col("__i") + F.col("__o")).drop("__v", "__i", "__o")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SMALL_SOURCES else df


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of each source, for ``sources`` with ``src`` and its number of ``blocks``:
    ``src``, ``slot`` and ``block``, the slot's rank among those of its source."""
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    step = max(1, round(total * 0.6180339887498949))
    while gcd(step, total) > 1:
        step += 1
    back = pow(step, -1, total) if total else 0  # leads from a point to its slot
    before = F.coalesce(F.sum("blocks").over(Window.orderBy("src").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sources.select("src", "blocks", before.alias("before")).where("blocks > 0").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(STEP).cast("long"))))
    points = parts.select("src", F.explode(F.sequence(F.col("before") + F.col("part"), F.col("before") + F.least(F.col("part") + STEP, "blocks") - 1)).alias("point"))
    wide = "decimal(38,0)"  # the product may not fit 64 bits
    slots = points.select("src", (F.col("point").cast("decimal(18,0)") * F.lit(back).cast("decimal(18,0)") % F.lit(max(total, 1)).cast(wide)).cast("long").alias("slot"))
    chunks = max(1, round(total ** 0.5))
    ranked = running_total(slots.withColumn("chunk", F.floor(F.col("slot") / -(-max(total, 1) // chunks))), "src", "chunk", "slot", F.lit(1), "block")
    return ranked.select("src", "slot", "block")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", block_words: int = 64, max_repeats: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The rows with their source's target, and the mix itself.

    Returns ``(rows, plays)``. ``rows`` has ``row`` (a number for each input row, so
    repeated ids stay apart), the id, source, ``size`` in words, ``source_size`` and
    ``target``. ``plays`` lists the mix: ``slot``, ``row``, ``first_word`` and ``words``
    of each stretch of a row that a slot plays. Slots are numbered from 0 and hold
    ``block_words`` words, the last one of a source what is left of its target. Every
    source with words is played, for its target in whole words, and a row at most
    ``max_repeats`` times. The same rows give the same mix whatever their order or
    partitioning.

    A null source is a source of its own; a null or empty text has no words and is
    never played. With no rows, or no words, the mix is empty."""
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = checkpoint_result(docs.select(F.col(id_col).alias("__id"), F.col(source_col).alias("source"),
                                          word_count(F.col(text_col)).alias("size"), key.alias("__key")))
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = targets(cyclic_weights(by_source, weights), max_repeats)
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    # whole words whose sum over all sources is right; no source is left out
    upto_here = F.sum("target").over(upto)
    whole = (F.round(upto_here) - F.round(upto_here - F.col("target"))).cast("long")
    sources = checkpoint_result(shares.select("*", F.row_number().over(upto).cast("long").alias("src"), F.least(
        F.greatest(whole, F.ceil(F.least("target", F.lit(1.0)))), F.col("source_size") * max_repeats).alias("quota")))
    n_docs, n_sources = sized.count(), sources.count()

    # rows of each source in shuffled order, with the words before each
    buckets = max(1, round(n_docs ** 0.5))
    known = sized.join(_small(sources, n_sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    known = known.withColumn("__b", F.pmod(F.shiftright("__key", 20), F.lit(buckets)))
    order = known.withColumn("__order", F.struct("__key", "__id", "size"))
    lined = running_total(order, "src", "__b", "__order", F.col("size"), "start")
    lined = checkpoint_result(lined.select("__id", "source", "size", "source_size", "target", "src", "quota", "start",
                                           F.monotonically_increasing_id().alias("row")))

    # each time that a row comes up before its source's quota is reached, and the blocks it lies in
    size, quota = F.col("source_size"), F.col("quota")
    rounds = lined.where("size > 0 and start < quota").select("src", "row", "size", "quota", F.explode(F.sequence(
        F.col("start"), quota - 1, size)).alias("begin"))
    end = F.least(F.col("begin") + F.col("size"), quota)
    pieces = rounds.select("src", "row", "quota", "begin", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    words_in = F.least(F.col("end"), (F.col("block") + 1) * block_words) - first
    stretches = pieces.select("src", "block", "row", (first - F.col("begin")).alias("first_word"), words_in.alias("words"))
    slots = schedule(sources.select("src", F.ceil(quota / block_words).alias("blocks")))
    plays = slots.hint("merge").join(stretches, ["src", "block"]).select("slot", "row", "first_word", "words")
    return lined.select("row", F.col("__id").alias(id_col), "source", "size", "source_size", "target"), plays


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Each row's id, size, source size and target with ``taken``, the words of it that
    the mix plays, repeats counted (0 when it plays none). See ``mix`` for options."""
    rows, plays = mix(docs, **options)
    taken = plays.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        *[c for c in rows.columns if c not in ("row", "source")], F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def repeat_to_mix(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The whole rows of the mix: each row as many times as the mix plays its first
    word, so a source's rows make up its target share, and rows it never starts go. See
    ``mix`` for options.

    Rows are told apart by their id and all other columns; rows equal in everything come
    back equally often. Without rows or words the result is empty."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.withColumn("__key_id", F.struct(F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)))
    rows, plays = mix(keyed, id_col="__key_id", text_col=text_col, **options)
    starts = plays.where("first_word = 0").groupBy("row").agg(F.count(F.lit(1)).cast("int").alias("n"))
    times = rows.join(starts, "row").groupBy(F.col("__key_id").alias("__times_id")).agg(F.max("n").alias("__times"))
    played = keyed.join(times, F.col("__key_id") == F.col("__times_id"))
    return played.withColumn("__times", F.explode(F.array_repeat(F.lit(0), F.col("__times")))).select(*columns)
