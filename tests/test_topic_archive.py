"""Streams over an archived topic start and resume at the topic's own offsets."""

import datetime as dt

from tests.helpers import assert_same_rows, duck_rows, spark_rows

from tidewater.plans import streams
from tidewater.sources.topic_archive import archive_topic, topic_stream
from tidewater.sources.topics import RECORD_SCHEMA

NOON = dt.datetime(2026, 3, 2, 12)


def land(spark, path, rows):
    """Archive made-up records, given as (partition, offset, key, value, minutes after noon)."""
    code = lambda text: None if text is None else text.encode()
    made = [(code(k), code(v), "t", p, o, NOON + dt.timedelta(minutes=m), 0) for p, o, k, v, m in rows]
    archive_topic(spark.createDataFrame(made, RECORD_SCHEMA), path, files=3)


def test_stream_device_latest(spark, odd, duck_odd):
    assert_same_rows(spark_rows(streams.stream_device_latest(spark, odd)), duck_rows(duck_odd, streams.STREAM_DEVICE_LATEST_SQL))
