"""Jobs that run again after their input has changed, and values that text files or
session settings used to distort. All rows are made up for the tests."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewater.operators import aggregates
from tidewater.operators.joins import lookup_left


def write(folder, name, rows):
    """Replace a table from outside Spark."""
    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(rows).to_parquet(f"{folder}/{name}.parquet")


def test_lookups_follow_their_files(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("old", "new"):
        write(folder, "facts", [{"code": "A"}])
        write(folder, "names", [{"code": "A", "name": name}])
        facts, names = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("facts", "names"))
        assert lookup_left(facts, names, "code", "code", ["name"]).first()["name"] == name


def test_latest_values_follow_their_files(spark, tmp_path):
    for rows in ([("d1", 1, "US")], [("d1", 1, "US"), ("d2", 2, "ZZ"), ("d2", 1, "AA")]):
        write(str(tmp_path), "seen", [dict(zip(("id", "t", "country"), r)) for r in rows])
        got = aggregates.time_extremes(spark.read.parquet(f"{tmp_path}/seen.parquet"), ["id"], "t", "country")
        assert {r.id: r.last_country for r in got.collect()} == ({"d1": "US"} if len(rows) == 1 else {"d1": "US", "d2": "ZZ"})


def test_small_groups_are_estimated_closely(spark):
    people = spark.range(2000 * 15).select((F.col("id") % 2000).alias("k"), F.when(F.col("id") >= 2000, F.col("id").cast("string")).otherwise("").alias("v"))
    rows = aggregates.approx_distinct_by(people, ["k"], "v", "n").collect()
    assert len(rows) == 2000 and all(abs(r.n - 15) <= 0.05 * 15 for r in rows)
