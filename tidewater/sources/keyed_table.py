"""Keyed tables stored by key range: a merge rewrites only the files whose ranges it touches.

A table is a folder with two parts. ``data`` holds files, each with the rows of one range of
keys; ``versions`` lists for every version the files that make it up and the first key each
is responsible for. A merge adds files and one version and changes nothing that is there, so
readers of older versions are not disturbed, and a merge that stops half way leaves no trace
in the table. Files that no needed version lists may be deleted by whoever owns the folder."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result


class KeyedTable:
    """A table of rows under ``key`` (a string or binary column without nulls).

    ``resolve`` turns several writes into what the table keeps of them, such as the newest one
    or their sum. It treats keys independently of each other, and may be applied to writes in
    parts and then to the results."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, resolve: Callable[[DataFrame], DataFrame],
                 rows_per_file: int = 1_000_000):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.resolve, self.rows_per_file = resolve, rows_per_file

    def files(self, before: int | None = None) -> list[tuple[object, str]]:
        """First key and path of every file of the newest version, or of the newest one
        older than ``before``; the first file's key is null. One entry for each file."""
        listed = self.versions()
        older = listed if before is None else listed.where(F.col("version") < before)
        newest = older.agg(F.max("version")).first()[0]
        rows = listed.where(F.col("version") == newest).select("start", "file").collect() if newest is not None else []
        return sorted(((r.start, r.file) for r in rows), key=lambda r: (r[0] is not None, r[0]))

    def read(self, files: list[tuple[object, str]] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its files."""
        paths = [path for _, path in (self.files() if files is None else files)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def file_of(self, files: list[tuple[object, str]]) -> Column:
        """The place in ``files`` of the one responsible for a row's key."""
        starts = [start for start, _ in files[1:]]

        @F.pandas_udf("int")
        def place(keys: pd.Series) -> pd.Series:
            return keys.map(lambda key: bisect_right(starts, key)).astype("int32")

        return place(F.col(self.key)) if starts else F.lit(0)

    def merge(self, writes: DataFrame, version: int | None = None) -> list[str]:
        """Apply ``writes`` as a new version; returns the files that it no longer uses.

        Give ``version`` where a merge may be repeated, such as the batch of a stream: the
        merge then starts from the version before and replaces what an earlier try has
        listed. Only files with a written key are read, and their rows written anew, in
        files of about ``rows_per_file``."""
        files = self.files(version)
        if version is None:
            version = self.newest() + 1
        placed = checkpoint_result(self.resolve(writes).withColumn("__file", self.file_of(files)))
        touched = sorted(r[0] for r in placed.select("__file").distinct().collect())
        if not touched:
            return []
        old = [files[i] for i in touched] if files else []
        merged = checkpoint_result(self.resolve(self.read(old).unionByName(placed.drop("__file"))))
        tasks = max(1, -(-merged.count() // self.rows_per_file))
        out = f"{self.path}/data/{uuid.uuid4().hex}"
        (merged.withColumn("range", self.file_of(files)).repartitionByRange(tasks, self.key)
         .sortWithinPartitions(self.key).write.partitionBy("range").parquet(out))
        written = self.spark.read.parquet(out).groupBy("range", F.col("_metadata.file_path").alias("file")).agg(
            F.min(self.key).alias("start")).orderBy("range", "start").collect()
        first = {r.range: r.file for r in reversed(written)}  # takes over the start of the range
        made = [(files[r.range][0] if files and first[r.range] == r.file else r.start, r.file) for r in written]
        if not files:
            made[0] = (None, made[0][1])
        kept = [entry for i, entry in enumerate(files) if i not in set(touched)]
        kind = self.spark.createDataFrame([], self.schema).schema[self.key].dataType.simpleString()
        listing = self.spark.createDataFrame(kept + made, f"start {kind}, file string")
        listing.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/version={version}")
        return [path for _, path in old]

    def versions(self) -> DataFrame:
        """The files of all versions: ``version``, ``start`` and ``file``."""
        try:
            return self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no version yet
                raise
            return self.spark.createDataFrame([], "version int, start string, file string")

    def newest(self) -> int:
        """The newest version's number; 0 without any."""
        return self.versions().agg(F.max("version")).first()[0] or 0
