"""Exact deduplication: rows grouped by a 128-bit digest of their text, with the
bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result


def _kept(keep: str) -> Callable[[Column], Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return F.min if keep == "smallest" else F.max


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Each row's id with its group of identical texts: ``keep_id`` (the smallest or
    largest id of the group), ``group_size``, ``kept`` and the text's ``text_sha256``.

    Grouping on (digest, bytes) compares the bytes, so texts that merely share a
    digest stay apart. It is combined map-side: a task sends each distinct text once,
    however many copies it has read. Rows then find their group by digest alone, in a
    join that adaptive execution can split for a text with very many copies; only if
    some digest covers several texts are those rows matched on their bytes too.

    A null text counts as empty. Rows with equal ids and texts all count towards the
    group and are all marked ``kept`` when their id is. An empty table gives an empty
    result. Columns other than the two named are ignored."""
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("__id"), digest(body).alias("__digest"), body.alias("__body"))
    texts = rows.groupBy("__digest", "__body").agg(
        _kept(keep)("__id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    sha = F.sha2("__body", 256).alias("text_sha256")
    groups = checkpoint_result(texts.select("__digest", "keep_id", "group_size", sha))
    collided = groups.groupBy("__digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__digest")
    if collided.isEmpty():
        found = rows.select("__id", "__digest").join(groups, "__digest")
    else:
        alone = rows.select("__id", "__digest").join(groups.join(collided, "__digest", "left_anti"), "__digest")
        shared = texts.join(collided, "__digest", "left_semi").withColumn("text_sha256", sha)
        found = alone.unionByName(rows.join(shared, ["__digest", "__body"]).drop("__body"))
    return found.select(F.col("__id").alias(id_col), "keep_id", "group_size",
                        (F.col("__id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One whole row of each group of identical texts, with the table's own columns.

    The other columns ride along as one struct picked by id, so the texts are moved
    once. A null text counts as empty and comes back as null if its row is the one
    kept; among rows equal in id and text any one stays. A row without an id stays only if
    no copy has one."""
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.col(text_col).isNull().alias("no_text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    pick = F.min_by if keep == "smallest" else F.max_by
    _kept(keep)
    missing = F.col(id_col).isNull()
    order = F.struct(missing if keep == "smallest" else ~missing, F.col(id_col))  # never null, so no row is passed over
    picked = docs.groupBy(F.md5(body).alias("__digest"), body.alias("__body")).agg(pick(row, order).alias("__row"))
    text = F.when(~F.col("__row.no_text"), F.col("__body").cast("string"))
    return picked.select(*[text.alias(c) if c == text_col else F.col(f"__row.c{others.index(c)}").alias(c)
                           for c in docs.columns])
