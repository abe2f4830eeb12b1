"""Jobs over keyed wide-column cells (``cell_writes``: rowkey, family, qualifier,
value, version - a log of puts) and cell tables built from install records.

Cell tables are plain Parquet folders of current cells. A merge always writes a new
folder, never over the folder it reads.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codec import long_bytes, utf8_bytes
from tidewater.operators import cells as ops
from tidewater.operators.aggregates import group_count, time_extremes
from tidewater.operators.ranking import global_positions
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

# Qualifiers of the ``info`` family and how their bytes decode.
INFO_COLUMNS = {"name": "string", "count": "long", "country": "string", "age": "int"}

# Current cells as SQL: the greatest version per cell, ties by the greatest value.
CURRENT_CELLS_SQL = """
current_cells AS (
  SELECT rowkey, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY version DESC, value DESC) AS rk
    FROM cell_writes) WHERE rk = 1
)"""


def cell_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_writes")


def install_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per install record with device, category and country: row key
    ``user_<aid>``, family ``info``, qualifier the store category, value the raw
    country as UTF-8, version the record time."""
    rows = read_table(spark, folder, "install_status").where(
        F.col("aid").isNotNull() & F.col("gpcategory").isNotNull() & F.col("country").isNotNull()
    )
    return ops.cells_from_rows(rows, "user_", "aid", "info", F.col("gpcategory"),
                               utf8_bytes(F.col("country")), F.col("uptime"))


INSTALL_CELLS_SQL = """
SELECT encode('user_' || aid) AS rowkey, 'info' AS family, gpcategory AS qualifier,
       encode(country) AS value, uptime AS version
FROM install_status WHERE aid IS NOT NULL AND gpcategory IS NOT NULL AND country IS NOT NULL
"""


def merge_cells(spark: SparkSession, writes: DataFrame, out: str, target: DataFrame | None = None) -> DataFrame:
    """Resolve ``writes`` on top of ``target`` (cells or a log of writes, if any) and write the current cells
    to ``out``, a folder that must differ from every input. Returns the written table."""
    merged = ops.current_cells(writes) if target is None else ops.upsert_cells(target, writes)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_cell_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current cell table of the write log, written to a new location."""
    return merge_cells(spark, cell_writes(spark, folder), out or run_dir(spark, "cells_upsert"))


UPSERT_CELL_LOG_SQL = f"WITH {CURRENT_CELLS_SQL} SELECT * FROM current_cells"


def scan_info_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current ``info`` cells as one row per row key with decoded name, count,
    country and age; a missing cell or a wrong-width value gives null. The family
    and qualifier filter is applied before resolution and reaches the scan."""
    return ops.latest_columns(cell_writes(spark, folder), "info", INFO_COLUMNS)


def dump_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every current cell as hexadecimal and UTF-8 text."""
    return ops.dump_cells(ops.current_cells(cell_writes(spark, folder)))


DUMP_CELLS_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT hex(rowkey) AS rowkey_hex, try(decode(rowkey)) AS rowkey_text, family, qualifier,
       hex(value) AS value_hex, try(decode(value)) AS value_text, version
FROM current_cells
"""


def range_scan_cells(spark: SparkSession, folder: str, family: str = "info",
                     start: bytes = b"spark_B", stop: bytes = b"spark_C") -> DataFrame:
    """Current cells of ``family`` with ``start <= rowkey < stop``. Family and key
    bounds are applied to the writes first - they commute with resolving versions -
    so they are pushed into the Parquet scan."""
    writes = ops.range_scan(cell_writes(spark, folder), family, start, stop)
    return ops.current_cells(writes)


RANGE_SCAN_CELLS_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT * FROM current_cells
WHERE family = 'info' AND rowkey >= encode('spark_B') AND rowkey < encode('spark_C')
"""


def sorted_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row keys in unsigned byte order with 1-based positions, numbered
    through a range-partitioned sort."""
    keys = cell_writes(spark, folder).select("rowkey").distinct()
    return global_positions(keys, [F.asc("rowkey")]).select("rowkey", "pos")


SORTED_ROW_KEYS_SQL = """
SELECT rowkey, row_number() OVER (ORDER BY rowkey) AS pos FROM (SELECT DISTINCT rowkey FROM cell_writes)
"""


def package_count_cells(spark: SparkSession, folder: str, out: str | None = None,
                        target: DataFrame | None = None, write_time_ms: int | None = None) -> DataFrame:
    """Install records per package stored as 8-byte big-endian count cells under
    ``spark_tab_par_<pkgname>`` and upserted into the target cell table (empty when
    none is given). Rerunning with the same input gives the same cells."""
    version = int(time.time() * 1000) if write_time_ms is None else write_time_ms
    counts = group_count(read_table(spark, folder, "install_status"), ["pkgname"])
    cells = ops.cells_from_rows(counts, "spark_tab_par_", "pkgname", "info", "count",
                                long_bytes(F.col("n")), F.lit(version))
    return merge_cells(spark, cells, out or run_dir(spark, "package_counts"), target)


def _latest_country_cells(spark: SparkSession, folder: str, load_version) -> DataFrame:
    rows = read_table(spark, folder, "install_status").where(F.col("country").isNotNull())
    latest = time_extremes(rows, ["pkgname"], "uptime", "country", first=False).select(
        "pkgname", F.col("last_country").alias("country"))
    return ops.cells_from_rows(latest, "spark_bulk_", "pkgname", "info", "count",
                               utf8_bytes(F.col("country")), load_version)


def bulk_load_package_country(spark: SparkSession, folder: str, out: str | None = None,
                              load_version: int | None = None, num_files: int | None = None) -> DataFrame:
    """Sorted bulk load of each package's latest country into the cell table.

    New cells (``spark_bulk_<pkgname>`` -> ``info:count`` = country) are sorted by
    row key into load files whose key ranges do not overlap (checked after the
    write), then merged into the current cells of the write log; the load wins on
    every key it touches. ``load_version`` defaults to one more than the greatest
    stored version.
    """
    out = out or run_dir(spark, "bulk_load")
    log = cell_writes(spark, folder)
    version = F.lit(load_version) if load_version is not None else None
    if version is None:
        top = log.agg(F.max("version")).collect()[0][0]
        version = F.lit((top or 0) + 1)
    cells = _latest_country_cells(spark, folder, version.cast("bigint"))
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ops.sort_for_load(cells, n).write.mode("overwrite").parquet(f"{out}/load")
    overlaps = ops.overlapping_files(ops.file_key_ranges(spark, f"{out}/load"))
    if overlaps.limit(1).count():
        raise RuntimeError("load files have overlapping key ranges")
    return merge_cells(spark, spark.read.parquet(f"{out}/load"), f"{out}/table", target=log)


BULK_LOAD_PACKAGE_COUNTRY_SQL = f"""
WITH {CURRENT_CELLS_SQL},
latest AS (
  SELECT pkgname, country FROM (
    SELECT pkgname, country, row_number() OVER (PARTITION BY pkgname ORDER BY uptime DESC, country DESC) AS rk
    FROM install_status WHERE country IS NOT NULL) WHERE rk = 1),
loaded AS (
  SELECT encode('spark_bulk_' || pkgname) AS rowkey, 'info' AS family, 'count' AS qualifier,
         encode(country) AS value, (SELECT max(version) + 1 FROM cell_writes) AS version
  FROM latest)
SELECT * FROM loaded
UNION ALL
SELECT c.* FROM current_cells c
WHERE NOT EXISTS (SELECT 1 FROM loaded l
                  WHERE l.rowkey = c.rowkey AND l.family = c.family AND l.qualifier = c.qualifier)
"""
