"""Catalog tables: create a database and a commented ORC table when absent, and
append files to it. Works with Spark's built-in catalog; no Hive metastore needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the install status table with their comments.
INSTALL_COLUMNS = [
    ("aid", "string", "device id"),
    ("pkgname", "string", "app package name"),
    ("uptime", "bigint", "record time, epoch milliseconds"),
    ("type", "int", "install status type"),
    ("country", "string", "country code"),
    ("gpcategory", "string", "store category"),
]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent (at ``location`` when given)."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, database: str, table: str, columns, fmt: str = "orc",
                 comment: str | None = None) -> None:
    """Create ``database.table`` with commented columns if it does not exist yet."""
    cols = ", ".join(f"`{n}` {t} COMMENT {_quote(c)}" for n, t, c in columns)
    note = f" COMMENT {_quote(comment)}" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING {fmt}{note}")


def append_rows(df: DataFrame, database: str, table: str) -> None:
    """Append rows to a catalog table by column position; earlier rows stay."""
    df.write.mode("append").insertInto(f"`{database}`.`{table}`")


def table_columns(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Name, type and comment of each column of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE `{database}`.`{table}`")


def run_sql(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None, args=None) -> DataFrame:
    """Run SQL text over named temporary views; values are passed as parameters
    (``args``), never pasted into the text."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args)


def save_bucketed(df: DataFrame, database: str, table: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` as a catalog table divided by a hash of ``key`` into sorted buckets,
    replacing an earlier one; returns the table. Tables with the same key and number of
    buckets are joined and grouped by that key without moving their rows again.

    ``df`` should hold few rows for each key, since all rows of a key share a bucket."""
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .saveAsTable(f"`{database}`.`{table}`"))
    return df.sparkSession.table(f"`{database}`.`{table}`")
