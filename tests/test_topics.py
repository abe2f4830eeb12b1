import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tidewater.plans import topics as t

SQL_PAIRS = [
    (t.subscribe_topics, t.SUBSCRIBE_TOPICS_SQL),
    (t.assign_partitions, t.ASSIGN_PARTITIONS_SQL),
    (t.messages_per_hour, t.MESSAGES_PER_HOUR_SQL),
    (t.tokenize_messages, t.TOKENIZE_MESSAGES_SQL),
    (t.offset_bucket_layout, t.OFFSET_BUCKET_LAYOUT_SQL),
    (t.offset_ranges, t.OFFSET_RANGES_SQL),
    (t.committed_offsets, t.COMMITTED_OFFSETS_SQL),
    (t.unread_records, t.UNREAD_RECORDS_SQL),
    (t.recovery_offsets, t.RECOVERY_OFFSETS_SQL),
    (t.ledger_after_processing, t.LEDGER_AFTER_PROCESSING_SQL),
]
IDS = [j.__name__ for j, _ in SQL_PAIRS]


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_at_scale(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql))


def test_recovery_rule_on_small_rows(spark):
    import datetime as dt

    from tidewater.streaming.offsets import recovery_offsets

    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # partition 0: stored 5, earliest 10; partition 1: stored 20, earliest 10; partition 2: none, earliest 3
    recs = spark.createDataFrame(
        [("t", 0, 10), ("t", 0, 11), ("t", 1, 10), ("t", 1, 30), ("t", 2, 3)],
        "topic string, partition int, offset bigint")
    commits = spark.createDataFrame([("g", "t", 0, 5, ts), ("g", "t", 1, 20, ts)],
                                    "group string, topic string, partition int, next_offset bigint, committed_at timestamp")
    got = {r.partition: r.start_offset for r in recovery_offsets(recs, commits, "g", "t").collect()}
    assert got == {0: 10, 1: 20, 2: 3}
    fresh = {r.partition: r.start_offset for r in recovery_offsets(recs, commits, "other", "t").collect()}
    assert fresh == {0: 12, 1: 31, 2: 4}


def test_bucket_rule_and_layout(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.layout import bucket_by_key

    df = spark.createDataFrame([(-3,), (None,), (5,), (13,), (-11,)], "k bigint")
    out = bucket_by_key(df, "k", 8).withColumn("part", F.spark_partition_id())
    rows = out.collect()
    assert {r.k: r.bucket for r in rows} == {-3: 5, None: 0, 5: 5, 13: 5, -11: 5}
    parts = {}
    for r in rows:
        parts.setdefault(r.bucket, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_bucket_folders_hold_one_bucket_each(spark, odd):
    import glob
    import os

    from pyspark.sql import functions as F

    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "bucket_layout_check")
    got = t.offset_bucket_layout(spark, odd, out=out)
    folders = sorted(os.path.basename(d) for d in glob.glob(out + "/bucket=*"))
    assert folders == [f"bucket={b}" for b in sorted(r.bucket for r in got.select("bucket").distinct().collect())]
    per_file = spark.read.parquet(out).groupBy(F.col("_metadata.file_path")).agg(F.countDistinct("bucket").alias("b"))
    assert per_file.where("b > 1").count() == 0
