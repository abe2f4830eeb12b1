"""Jobs over JSON-lines user files (``people_json``: path, line_no, line).

User objects carry ``name`` and ``age``, often ``city``, sometimes ``tags`` (an
array) or ``address``. Lines may be empty, truncated or repeated; ages may be
strings, null, or beyond 32 or 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_fields import integral_from_json, json_fields, simple_upper
from tidewater.functions.text import is_blank
from tidewater.operators.layout import checkpoint_result
from tidewater.session import run_dir
from tidewater.sources.files import bracketed_line, write_text
from tidewater.sources.tables import read_table


def people_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people_json")


def parsed_people(spark: SparkSession, folder: str, strings=("name", "city"), texts=("age",),
                  string_lists=("tags",)) -> DataFrame:
    """Every line with its strict parse: validity, keys, and the requested fields
    (string fields, compact JSON texts, string lists). Jobs ask only for the
    fields they use, so the Python step returns no more than needed."""
    lines = people_lines(spark, folder)
    return lines.select(
        "path", "line_no", "line",
        json_fields(F.col("line"), strings=strings, texts=texts, string_lists=string_lists).alias("j"),
    )


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each line parsed without a schema: whether it is one JSON value, its sorted
    top-level keys when an object, and its ``age`` as compact JSON text."""
    p = parsed_people(spark, folder, strings=(), texts=("age",), string_lists=())
    return p.select(
        "path", "line_no",
        F.col("j.valid").alias("valid"),
        F.col("j.keys").alias("keys"),
        F.col("j.age__json").alias("age_text"),
    )


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines read as ``(name, age)`` records; a line that is not a JSON
    object is kept with null fields and ``corrupt`` set."""
    p = parsed_people(spark, folder, strings=("name",), string_lists=()).where(~is_blank(F.col("line")))
    return p.select(
        "path", "line_no",
        F.col("j.name").alias("name"),
        integral_from_json(F.col("j.age__json"), 64).alias("age"),
        (~F.col("j.is_object")).alias("corrupt"),
    )


def typed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Valid user objects under the declared types ``name string, age int``; an age
    outside the 32-bit range, a string or a missing age gives null."""
    p = parsed_people(spark, folder, strings=("name",), string_lists=()).where(F.col("j.is_object"))
    return p.select(
        "path", "line_no",
        F.col("j.name").alias("name"),
        integral_from_json(F.col("j.age__json"), 32).alias("age"),
    )


def upper_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per string tag of each user object, upper-cased character by
    character, with its index in the tag array."""
    p = parsed_people(spark, folder, strings=(), texts=()).where(F.col("j.tags").isNotNull())
    tags = p.select("path", "line_no", F.posexplode("j.tags").alias("pos", "tag"))
    return tags.where(F.col("tag").isNotNull()).select(
        "path", "line_no", F.col("pos").cast("int"), simple_upper(F.col("tag")).alias("tag")
    )


def name_count_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Users per name over non-blank lines (a missing or non-string name is the null
    group) written as ``[name,count]`` text lines, replacing earlier output.
    Returns the written lines."""
    out = out or run_dir(spark, "name_counts")
    p = parsed_people(spark, folder, strings=("name",), texts=(), string_lists=()).where(~is_blank(F.col("line")))
    counts = p.groupBy(F.col("j.name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    lines = checkpoint_result(counts.select(bracketed_line("name", "n").alias("line")))
    write_text(lines, out)
    return lines


def _ages(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed_people(spark, folder, strings=("city",), string_lists=()).where(F.col("j.is_object"))
    return p.select(
        "path", "line_no",
        F.col("j.city").alias("city"),
        integral_from_json(F.col("j.age__json"), 64).alias("age"),
    )


def mean_age_by_city(spark: SparkSession, folder: str, function_name: str = "mean_of_partials") -> DataFrame:
    """Mean user age per city through a named aggregate called from SQL text.

    Exact partial sums and counts are computed per (city, hash slice) with native
    aggregates; the registered aggregate then merges at most one partial per slice
    for each city, so no city - however common - is gathered into one task.
    """
    from tidewater.operators.user_aggregates import register_mean_of_partials

    register_mean_of_partials(spark, function_name)
    view = f"user_ages_{abs(hash((folder, function_name))) % 10**8}"
    _ages(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT city, {function_name}(s, n) AS avg_age
        FROM (SELECT city, pmod(xxhash64(path, line_no), 256) AS slice,
                     sum(CAST(age AS DECIMAL(38,0))) AS s, count(age) AS n
              FROM {view} GROUP BY city, slice)
        GROUP BY city
    """)


def mean_age_mergeable(spark: SparkSession, folder: str) -> DataFrame:
    """Global mean age with an exact 38-digit sum: the buffer is (decimal sum, count),
    merged across partitions, and finished as ``sum / count``."""
    from tidewater.operators.user_aggregates import exact_mean

    return exact_mean(_ages(spark, folder), "age")


def lines_like_count(spark: SparkSession, folder: str, pattern: str = "%zhao%") -> DataFrame:
    """Raw lines under a one-column schema, counted where they match a
    case-sensitive LIKE pattern."""
    lines = people_lines(spark, folder).select("line")
    return lines.where(F.col("line").like(pattern)).agg(F.count(F.lit(1)).alias("n"))


LINES_LIKE_COUNT_SQL = "SELECT count(*) AS n FROM people_json WHERE line LIKE '%zhao%'"
