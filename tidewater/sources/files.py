"""File sources and sinks: text, JSON lines, ORC, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def read_declared(df: DataFrame, ddl: str) -> DataFrame:
    """Lay declared names and types over a frame's columns by position.

    Sources that store positional columns (``_col0``, ``_col1``, ...) are renamed
    and cast to the declared schema; values that do not fit a type become null.
    """
    schema = parse_ddl(ddl)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"declared {len(schema.fields)} columns, found {len(df.columns)}")
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_orc_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """ORC files whose column names are positional, read under a declared schema."""
    return read_declared(spark.read.orc(path), ddl)


def read_json_lines(spark: SparkSession, path, schema: str | None = None) -> DataFrame:
    """JSON-lines files, with a declared schema or one inferred from the data. Lines
    that do not parse are kept as rows of nulls (permissive mode)."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_orc(spark: SparkSession, path) -> DataFrame:
    """ORC files under the schema stored in the files."""
    return spark.read.orc(path)


def read_text(spark: SparkSession, path, line_col: str = "line") -> DataFrame:
    """One row per line of a text file or folder."""
    return spark.read.text(path).withColumnRenamed("value", line_col)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column frame as text lines (a folder of files)."""
    df.write.mode(mode).text(path)


def write_orc(df: DataFrame, path: str, compression: str = "zstd", mode: str = "overwrite") -> None:
    """Write ORC with the given codec, replacing earlier output by default.
    An empty frame still writes a file carrying the schema."""
    df.write.mode(mode).option("compression", compression).orc(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines, replacing earlier output by default."""
    df.write.mode(mode).json(path)


def bracketed_line(*cols) -> F.Column:
    """``[a,b,...]`` with nulls printed as ``null``, the text form of a row."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("null"))
             for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
