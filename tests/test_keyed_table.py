"""A keyed table by ranges: merges equal a merge of everything, and leave other files alone."""

import random

from pyspark.sql import functions as F

from tidewater.operators.cells import current_cells
from tidewater.sources.keyed_table import KeyedTable

CELLS = "rowkey binary, family string, qualifier string, value binary, version bigint"


def test_small_merge_leaves_other_ranges_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CELLS, "rowkey", current_cells, rows_per_file=100)
    rnd = random.Random(1)
    cell = lambda i, version: (f"{i:05}".encode(), "info", rnd.choice("ab"), str(version).encode(), version)
    writes = [[cell(rnd.randrange(2000), v) for v in range(900)],
              [cell(7, 1000), cell(9, 1001), cell(7, 3)],
              [(b"", "info", "a", b"", 1), (b"\xff\xff", "info", "a", None, 1)],
              [cell(600 + i, 2000 + i) for i in range(300)]]
    everything = []
    assert table.read().count() == 0
    for i, rows in enumerate(writes):
        before = dict((path, start) for start, path in table.files())
        dropped = table.merge(spark.createDataFrame(rows, CELLS))
        after = dict((path, start) for start, path in table.files())
        everything += rows
        want = current_cells(spark.createDataFrame(everything, CELLS))
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, want.collect()))
        assert set(before) - set(after) == set(dropped)
        if i == 1:
            assert len(dropped) == 1 and len(before) > 5
    assert table.merge(spark.createDataFrame([], CELLS)) == []
    ranges = spark.read.parquet(*after).groupBy(F.col("_metadata.file_path").alias("f")).agg(F.min("rowkey"), F.max("rowkey")).collect()
    ordered = sorted((bytes(low), bytes(high)) for _, low, high in ranges)
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def test_repeated_merge_of_one_version(spark, tmp_path):
    count = lambda rows: rows.groupBy("k").agg(F.max("n").alias("n"))
    table = KeyedTable(spark, str(tmp_path), "k string, n long", "k", count)
    table.merge(spark.createDataFrame([("a", 1), ("b", 5)], "k string, n long"), version=1)
    for _ in range(2):
        table.merge(spark.createDataFrame([("a", 3)], "k string, n long"), version=2)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 5)]
    assert table.newest() == 2
