"""Keyed cell tables: wide-column puts kept as a DataFrame of cells.

A cell is ``(rowkey binary, family string, qualifier string, value binary,
version bigint)``; the identity of a cell is ``(rowkey, family, qualifier)``.
A table of writes is resolved to current cells by keeping, per cell, the write with
the greatest version, ties broken by the greatest value in unsigned byte order.
Binary columns compare as unsigned bytes in Spark, so ``rowkey`` ranges and sorts
follow the key order of a sorted key-value store, and Parquet statistics on
``rowkey`` let range filters skip files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.codec import bytes_int, bytes_long, upper_hex, utf8_bytes, utf8_text

CELL_COLUMNS = ["rowkey", "family", "qualifier", "value", "version"]
CELL_KEY = ["rowkey", "family", "qualifier"]


def cells_from_rows(rows: DataFrame, key_prefix: str, key_col, family: str, qualifier,
                    value: Column, version: Column) -> DataFrame:
    """One cell per input row under the row key ``key_prefix + key``.

    ``qualifier`` is a literal name or a Column; ``value`` must already be binary.
    """
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    qual = F.lit(qualifier) if isinstance(qualifier, str) else qualifier
    return rows.select(
        utf8_bytes(F.concat(F.lit(key_prefix), key.cast("string"))).alias("rowkey"),
        F.lit(family).alias("family"),
        qual.cast("string").alias("qualifier"),
        value.cast("binary").alias("value"),
        version.cast("bigint").alias("version"),
    )


def current_cells(writes: DataFrame, priority: Column | None = None) -> DataFrame:
    """Resolve a log of writes to one current row per cell.

    The winner has the greatest ``version``; among equal versions an optional
    ``priority`` (for example "this write is part of the new load") and then the
    greatest value win. ``max`` over a struct aggregates partially on the map
    side, so a very hot cell costs one row per task before the shuffle.
    Repeated writes change nothing and the result does not depend on write order.
    """
    prio = priority if priority is not None else F.lit(0)
    ranked = writes.select(*CELL_KEY, F.struct(
        F.col("version"), prio.alias("prio"), F.col("value")
    ).alias("w"))
    return ranked.groupBy(*CELL_KEY).agg(F.max("w").alias("w")).select(
        *CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version")
    )


def upsert_cells(target: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` on top of the ``target`` cells: for every cell written, the
    newest write replaces the stored cell (an equal version is won by the new
    write); all other cells stay."""
    both = target.select(*CELL_COLUMNS, F.lit(0).alias("__new")).unionByName(
        writes.select(*CELL_COLUMNS, F.lit(1).alias("__new"))
    )
    return current_cells(both, F.col("__new"))


def range_scan(cells: DataFrame, family: str, start: bytes | None, stop: bytes | None) -> DataFrame:
    """Cells of one family whose row key lies in ``[start, stop)`` (unsigned byte
    order, a proper prefix first); either bound may be open. The comparison is
    pushed into the Parquet scan."""
    cond = F.col("family") == family
    if start is not None:
        cond = cond & (F.col("rowkey") >= F.lit(bytearray(start)))
    if stop is not None:
        cond = cond & (F.col("rowkey") < F.lit(bytearray(stop)))
    return cells.where(cond)


# Value kinds for ``scan_columns``: how stored bytes decode into a typed column.
DECODERS = {
    "string": utf8_text,
    "long": bytes_long,
    "int": bytes_int,
    "binary": lambda v: v,
}


def scan_columns(cells: DataFrame, family: str, columns: dict[str, str]) -> DataFrame:
    """One row per row key with the named qualifiers of ``family`` as typed columns.

    ``columns`` maps qualifier to kind (``string``, ``long``, ``int``, ``binary``).
    Rows without any of the qualifiers are absent; a missing cell, or a value whose
    length does not fit its kind, gives null.
    """
    wanted = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(columns)))
    picked = wanted.groupBy("rowkey").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in columns
    ])
    return picked.select("rowkey", *[DECODERS[kind](F.col(q)).alias(q) for q, kind in columns.items()])


def latest_columns(writes: DataFrame, family: str, columns: dict[str, str]) -> DataFrame:
    """``scan_columns`` over a log of writes: the newest write to each cell is picked for
    all columns of a row key at once, so the log is shuffled once."""
    wanted = writes.where((F.col("family") == family) & F.col("qualifier").isin(list(columns)))
    picked = wanted.groupBy("rowkey").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q) for q in columns
    ])
    return picked.select("rowkey", *[DECODERS[kind](F.col(q)["value"]).alias(q) for q, kind in columns.items()])


def dump_cells(cells: DataFrame) -> DataFrame:
    """Every cell as readable text: hexadecimal and UTF-8 forms of key and value."""
    return cells.select(
        upper_hex("rowkey").alias("rowkey_hex"),
        utf8_text("rowkey").alias("rowkey_text"),
        "family",
        "qualifier",
        upper_hex("value").alias("value_hex"),
        utf8_text("value").alias("value_text"),
        "version",
    )


def sort_for_load(cells: DataFrame, num_files: int) -> DataFrame:
    """Cells range-partitioned and sorted by row key, so that each output file
    covers a key range disjoint from every other file's."""
    return cells.repartitionByRange(num_files, "rowkey").sortWithinPartitions(*CELL_KEY)


def file_key_ranges(spark, path: str) -> DataFrame:
    """Smallest and largest row key of each file of a written cell folder."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.min("rowkey").alias("first_key"), F.max("rowkey").alias("last_key"))
    )


def overlapping_files(ranges: DataFrame) -> DataFrame:
    """Pairs of neighbouring files (in key order) whose key ranges overlap; empty
    when the files can be loaded as disjoint sorted runs."""
    from pyspark.sql import Window

    w = Window.orderBy("first_key", "file")
    return ranges.withColumn("prev_last", F.lag("last_key").over(w)).where(
        F.col("prev_last") >= F.col("first_key")
    )
