import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tidewater.operators.layout import checkpoint_result, coalesce_output, partition_arrays, rebalance, tag_partition
from tidewater.operators.rowwise import flat_map, foreach_chunk, map_batches
from tidewater.sources.values import integer_range


def test_integer_range_slices(spark):
    df = tag_partition(integer_range(spark, 1, 11, 2), "part")
    got = {r.value: r.part for r in df.collect()}
    assert got == {**{i: 0 for i in range(1, 6)}, **{i: 1 for i in range(6, 11)}}
    arrays = {r.part: r["values"] for r in partition_arrays(integer_range(spark, 1, 22, 4), "value").collect()}
    assert arrays == {0: [1, 2, 3, 4, 5], 1: [6, 7, 8, 9, 10], 2: [11, 12, 13, 14, 15], 3: [16, 17, 18, 19, 20, 21]}


def test_flat_map_doubles_elements(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id int, xs array<int>")
    got = sorted(r.v for r in flat_map(df, "xs", lambda x: x * 2, "v").collect())
    assert got == [2, 4, 6, 8]


def test_map_batches_matches_expression(spark):
    df = integer_range(spark, 1, 11, 3)
    setups = []

    def doubled(batch, state):
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column(0), 2)], names=["value"])

    out = map_batches(df, doubled, "value long", setup=lambda: setups.append(1))
    assert sorted(r.value for r in out.collect()) == list(range(2, 21, 2))


def test_foreach_chunk_writes_every_row(spark, tmp_path):
    folder = str(tmp_path)

    def send(rows):
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as fh:
            fh.write("\n".join(str(r.value) for r in rows))

    foreach_chunk(integer_range(spark, 0, 2500, 4), send, chunk_rows=300)
    seen = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            chunk = fh.read().split("\n")
            assert len(chunk) <= 300
            seen.extend(int(x) for x in chunk)
    assert sorted(seen) == list(range(2500))


def test_layout_keeps_rows(spark):
    df = integer_range(spark, 0, 1000, 8)
    assert coalesce_output(df, 3).rdd.getNumPartitions() == 3
    assert rebalance(df, 5).count() == 1000
    cut = checkpoint_result(df.groupBy((F.col("value") % 3).alias("k")).count())
    assert sorted(r["count"] for r in cut.collect()) == [333, 333, 334]
