"""Code-to-name dictionaries loaded from delimited text files.

A dictionary file holds one ``code<sep>name`` entry per line: ``.dat`` files use a
tab, ``.conf`` files a single space. Lines without the separator (blank lines,
comments, bare codes) or with an empty code are ignored, and fields after the
second are ignored. When a code appears more than once, the entry from the latest
``(modified, path, line_no)`` wins, so a newer file overrides an older one and a
later line overrides an earlier line of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field separator per file suffix: tab for .dat files, one space for .conf files.
SEPARATORS = {".dat": "\t", ".conf": " "}


def split_dictionary_line(path, line):
    """The fields of a dictionary line by its file's separator, or null when the
    file suffix has no known separator."""
    expr = F.lit(None).cast("array<string>")
    for suffix, sep in SEPARATORS.items():
        expr = F.when(path.endswith(suffix), F.split(line, sep, -1)).otherwise(expr)
    return expr


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Entries ``(code, name, modified, path, line_no)`` of raw dictionary lines.

    ``lines`` has columns ``path``, ``modified``, ``line_no`` and ``line``. A line
    with the separator but nothing after it gives the name ``''``.
    """
    fields = split_dictionary_line(F.col("path"), F.col("line"))
    return (
        lines.select("path", "modified", "line_no", fields.alias("fields"))
        .where(F.size("fields") >= 2)
        .select(
            F.col("fields")[0].alias("code"),
            F.col("fields")[1].alias("name"),
            "modified", "path", "line_no",
        )
        .where(F.col("code") != "")
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """One row per code: the entry with the latest ``(modified, path, line_no)``.

    ``max_by`` is a declarative aggregate, so Spark combines it map-side before the
    shuffle and a code repeated many times costs one row per task, not one group.
    """
    order = F.struct("modified", "path", "line_no", "name")
    return entries.groupBy("code").agg(F.max_by("name", order).alias("name"))


def dictionary_from_lines(lines: DataFrame) -> DataFrame:
    """Dictionary ``(code, name)`` from raw dictionary lines, the last duplicate winning."""
    return latest_entries(parse_dictionary_lines(lines))


def read_dictionary_lines(spark: SparkSession, paths) -> DataFrame:
    """Raw lines of dictionary files with their file path, modification time and
    a line order, as ``parse_dictionary_lines`` expects them.

    The order of a line within its file is (start of the file split it was read
    from, read position), which stays correct when a large file is split.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    return raw.select(
        "path",
        "modified",
        F.struct(F.col("block"), F.monotonically_increasing_id().alias("pos")).alias("line_no"),
        F.col("value").alias("line"),
    )


def load_dictionary(spark: SparkSession, paths) -> DataFrame:
    """Load delimited dictionary files into a ``(code, name)`` table."""
    return dictionary_from_lines(read_dictionary_lines(spark, paths))
