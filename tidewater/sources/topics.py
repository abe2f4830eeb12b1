"""Message topics: reading, decoding, assigning partitions and publishing.

Records have the column layout of Spark's Kafka source: ``key binary, value
binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``. The same functions work on a live topic
(``format("kafka")``, when its connector is on the classpath) and on an archived
copy of a topic stored as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codec import utf8_bytes

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")


def subscribe_options(bootstrap: str, topics: list[str], starting: str = "earliest") -> dict[str, str]:
    """Options of a live subscription to whole topics, from ``earliest`` or ``latest``
    offsets, or from a JSON map of per-partition offsets."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
    }


def assign_options(bootstrap: str, topic: str, partitions: list[int], starting: str = "earliest") -> dict[str, str]:
    """Options of a live read of chosen partitions of one topic."""
    import json

    return {
        "kafka.bootstrap.servers": bootstrap,
        "assign": json.dumps({topic: sorted(partitions)}),
        "startingOffsets": starting,
    }


def starting_offsets_json(rows: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON from (topic, partition, offset) triples, used to seed a
    new live query from a ledger of stored offsets."""
    import json

    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in rows:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)


def read_live_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame over a live topic (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def subscribe(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of whole topics."""
    return records.where(F.col("topic").isin(topics))


def assign(records: DataFrame, topic: str, partitions: list[int]) -> DataFrame:
    """Records of chosen partitions of one topic (pushed into the scan)."""
    return records.where((F.col("topic") == topic) & F.col("partition").isin(list(partitions)))


def decode_records(records: DataFrame, with_key: bool = False, with_timestamp: bool = False) -> DataFrame:
    """Topic, partition and offset with the value (and optionally key) decoded as
    UTF-8 text; null stays null and empty bytes give ''."""
    cols = [F.col("topic"), F.col("partition"), F.col("offset")]
    if with_key:
        cols.append(F.col("key").cast("string").alias("key"))
    cols.append(F.col("value").cast("string").alias("value"))
    if with_timestamp:
        cols.append(F.col("timestamp"))
    return records.select(*cols)


def to_messages(df: DataFrame, topic: str, value: Column, key: Column | None = None,
                partition: int | None = None) -> DataFrame:
    """Rows as messages ``(topic, key, value, partition)`` for a topic sink: the value
    as UTF-8 bytes, no key unless given, and a fixed partition only when chosen."""
    return df.select(
        F.lit(topic).alias("topic"),
        (utf8_bytes(key) if key is not None else F.lit(None).cast("binary")).alias("key"),
        utf8_bytes(value).alias("value"),
        F.lit(partition).cast("int").alias("partition"),
    )


def publish(messages: DataFrame, options: dict[str, str]) -> None:
    """Send messages to a live topic (needs the Kafka connector). Rows with a
    ``partition`` go to that partition; others are placed by the producer."""
    cols = [c for c in ("topic", "key", "value", "partition") if c in messages.columns]
    messages.select(*cols).write.format("kafka").options(**options).save()


def append_to_archive(messages: DataFrame, path: str) -> None:
    """Append messages to a topic archive folder (Parquet, topic-sink columns) -
    the file-backed stand-in for a live topic when no broker is reachable."""
    cols = [c for c in ("topic", "key", "value", "partition") if c in messages.columns]
    messages.select(*cols).write.mode("append").parquet(path)


def encode_records(df: DataFrame, cols: list[str]) -> Column:
    """Message bytes of a record: its fields as one JSON object in UTF-8; a null
    record gives null bytes."""
    record = F.struct(*[F.col(c) for c in cols])
    return utf8_bytes(F.to_json(record))


def assign_all(records: DataFrame, topic: str) -> DataFrame:
    """Every partition of one topic."""
    return records.where(F.col("topic") == topic)
