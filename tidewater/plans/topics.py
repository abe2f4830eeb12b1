"""Jobs over an archived message topic (``topic_records``, in the column layout of
a topic source) and a consumer's offset commit history (``offset_commits``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import split_words
from tidewater.functions.time import format_hour_index, hour_index
from tidewater.operators.layout import write_buckets
from tidewater.session import run_dir
from tidewater.sources import topics as tp
from tidewater.sources.tables import read_table
from tidewater.streaming import offsets as off

GROUP = "enrich-app"
TOPIC = "country_codes"


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def subscribe_topics(spark: SparkSession, folder: str, topics=("country_codes", "text_lines")) -> DataFrame:
    """Whole topics read from the earliest offsets, keys and values decoded as text."""
    recs = tp.subscribe(topic_records(spark, folder), list(topics))
    return tp.decode_records(recs, with_key=True, with_timestamp=True)


SUBSCRIBE_TOPICS_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM topic_records WHERE topic IN ('country_codes', 'text_lines')
"""


def assign_partitions(spark: SparkSession, folder: str, topic: str = TOPIC, partitions=range(6)) -> DataFrame:
    """Only the chosen partitions of a topic, values decoded as text."""
    return tp.decode_records(tp.assign(topic_records(spark, folder), topic, list(partitions)))


ASSIGN_PARTITIONS_SQL = """
SELECT topic, partition, "offset", decode(value) AS value FROM topic_records
WHERE topic = 'country_codes' AND partition BETWEEN 0 AND 5
"""


def messages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic per UTC hour of their own timestamp (``yyyyMMddHH``),
    counted per integer hour and formatted once per group."""
    recs = topic_records(spark, folder).select("topic", hour_index(F.col("timestamp")).alias("h"))
    counts = recs.groupBy("topic", "h").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select("topic", format_hour_index("h").alias("hour"), "messages")


MESSAGES_PER_HOUR_SQL = """
SELECT topic, strftime(timezone('UTC', timestamp), '%Y%m%d%H') AS hour, count(*) AS messages
FROM topic_records GROUP BY 1, 2
"""


def tokenize_messages(spark: SparkSession, folder: str, topic: str = "text_lines") -> DataFrame:
    """Each text message split into single-space tokens (trailing empty tokens
    dropped, leading and inner ones kept)."""
    recs = topic_records(spark, folder).where(F.col("topic") == topic)
    return recs.select("topic", "partition", "offset", split_words(F.col("value").cast("string")).alias("tokens"))


TOKENIZE_MESSAGES_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN NULL
            WHEN decode(value) = '' THEN ['']
            WHEN rtrim(decode(value), ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(decode(value), ' '), ' ') END AS tokens
FROM topic_records WHERE topic = 'text_lines'
"""


def offset_bucket_layout(spark: SparkSession, folder: str, n: int = 8, shift: int = 1_000_000_000,
                         out: str | None = None) -> DataFrame:
    """Records routed to ``n`` buckets by their shifted offset (``offset - shift``,
    so keys can be negative) modulo ``n``, made non-negative, and written with the
    rows of each bucket together in their own folder. Returns the written table."""
    out = out or run_dir(spark, "offset_buckets")
    recs = topic_records(spark, folder).select(
        "topic", "partition", "offset", (F.col("offset") - F.lit(shift)).alias("k")
    )
    write_buckets(recs, "k", n, out)
    # the declared schema also reads back an empty layout, which has no data files
    schema = "topic string, partition int, offset bigint, k bigint, bucket int"
    return spark.read.schema(schema).parquet(out).select("topic", "partition", "offset", "bucket")


OFFSET_BUCKET_LAYOUT_SQL = """
SELECT topic, partition, "offset", CAST(coalesce((("offset" - 1000000000) % 8 + 8) % 8, 0) AS INTEGER) AS bucket
FROM topic_records
"""


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """From and until (exclusive) offsets and record counts per topic partition."""
    return off.offset_ranges(topic_records(spark, folder))


OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM topic_records GROUP BY topic, partition
"""


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The stored next offset of every group per topic partition: its latest commit,
    even when that commit went backwards after a replay."""
    return off.stored_offsets(offset_commits(spark, folder))


STORED_SQL = """
stored AS (
  SELECT "group", topic, partition, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY "group", topic, partition
                                 ORDER BY committed_at DESC, next_offset DESC) AS rk
    FROM offset_commits) WHERE rk = 1
)"""

COMMITTED_OFFSETS_SQL = f"WITH {STORED_SQL} SELECT * FROM stored"


def unread_records(spark: SparkSession, folder: str, group: str = GROUP, topic: str = TOPIC) -> DataFrame:
    """Records of ``topic`` at or beyond the group's stored offset of their
    partition; in a partition without a stored offset every record is unread."""
    recs = tp.assign_all(topic_records(spark, folder), topic)
    return tp.decode_records(off.unread(recs, offset_commits(spark, folder), group, topic))


UNREAD_RECORDS_SQL = f"""
WITH {STORED_SQL}
SELECT r.topic, r.partition, r."offset", decode(r.value) AS value
FROM topic_records r LEFT JOIN stored s
  ON s."group" = 'enrich-app' AND s.topic = r.topic AND s.partition = r.partition
WHERE r.topic = 'country_codes' AND (s.next_offset IS NULL OR r."offset" >= s.next_offset)
"""


def recovery_offsets(spark: SparkSession, folder: str, group: str = GROUP, topic: str = TOPIC) -> DataFrame:
    """Start offset of each live partition after a restart: the stored offset raised
    to the earliest retained one; with no stored offset at all, the latest."""
    return off.recovery_offsets(topic_records(spark, folder), offset_commits(spark, folder), group, topic)


RECOVERY_OFFSETS_SQL = f"""
WITH {STORED_SQL},
live AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest
         FROM topic_records WHERE topic = 'country_codes' GROUP BY 1, 2),
mine AS (SELECT partition, next_offset FROM stored WHERE "group" = 'enrich-app' AND topic = 'country_codes')
SELECT l.topic, l.partition, l.earliest, m.next_offset AS stored,
       CASE WHEN (SELECT count(*) > 0 FROM mine) THEN greatest(coalesce(m.next_offset, 0), l.earliest)
            ELSE l.latest END AS start_offset
FROM live l LEFT JOIN mine m ON m.partition = l.partition
"""


def ledger_after_processing(spark: SparkSession, folder: str, group: str = GROUP, topic: str = TOPIC,
                            work: str | None = None) -> DataFrame:
    """Process every unread record of ``topic`` for ``group``, then append the new
    next offsets to the group's ledger (a copy of the commit history), and return
    the group's ledger for the topic afterwards. A partition's stored offset is
    never lowered; commits are written only after the output is."""
    work = work or run_dir(spark, "offset_ledger")
    ledger_path = f"{work}/ledger"
    offset_commits(spark, folder).write.mode("overwrite").parquet(ledger_path)
    recs = tp.assign_all(topic_records(spark, folder), topic)
    ledger = spark.read.parquet(ledger_path)
    todo = off.unread(recs, ledger, group, topic)
    tp.decode_records(todo).write.mode("overwrite").parquet(f"{work}/output")
    commits = off.next_commits(recs, ledger, group, topic, dt.datetime.now(dt.timezone.utc))
    commits.write.mode("append").parquet(ledger_path)
    latest = off.stored_offsets(spark.read.parquet(ledger_path))
    return latest.where((F.col("group") == group) & (F.col("topic") == topic)).select(
        "group", "topic", "partition", "next_offset"
    )


LEDGER_AFTER_PROCESSING_SQL = f"""
WITH {STORED_SQL},
mine AS (SELECT partition, next_offset FROM stored WHERE "group" = 'enrich-app' AND topic = 'country_codes'),
recs AS (SELECT partition, max("offset") + 1 AS upto FROM topic_records WHERE topic = 'country_codes' GROUP BY 1),
parts AS (SELECT partition FROM mine UNION SELECT partition FROM recs)
SELECT 'enrich-app' AS "group", 'country_codes' AS topic, p.partition,
       CASE WHEN m.next_offset IS NULL THEN r.upto
            WHEN r.upto IS NULL THEN m.next_offset
            ELSE greatest(m.next_offset, r.upto) END AS next_offset
FROM parts p LEFT JOIN mine m ON m.partition = p.partition LEFT JOIN recs r ON r.partition = p.partition
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Unread records and expired offsets of every consumer group, by topic partition."""
    return off.consumer_lag(topic_records(spark, folder), offset_commits(spark, folder))


CONSUMER_LAG_SQL = f"""
WITH {STORED_SQL},
parts AS (SELECT "group", topic, partition FROM stored
          UNION SELECT s."group", s.topic, r.partition FROM stored s JOIN topic_records r ON r.topic = s.topic)
SELECT p."group", p.topic, p.partition, any_value(s.next_offset) AS next_offset, min(r."offset") AS earliest,
       max(r."offset") AS last_offset, count(r."offset") FILTER (s.next_offset IS NULL OR r."offset" >= s.next_offset) AS unread,
       coalesce(any_value(s.next_offset) < min(r."offset"), false) AS expired
FROM parts p LEFT JOIN stored s USING ("group", topic, partition)
LEFT JOIN topic_records r ON r.topic = p.topic AND r.partition = p.partition
GROUP BY 1, 2, 3
"""
