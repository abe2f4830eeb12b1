"""Stream jobs over the archived topic and the landed text lines, run to the end of
the available data and returned as their final results.

Each job streams the table's files with a file source (the same code runs on a
live topic source), writes batch-keyed output and progress under a fresh folder of
the shared checkpoint location, and reads the written output back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.dictionaries import load_dictionary
from tidewater.plans.installs import DICTIONARY_SQL
from tidewater.plans.topics import STORED_SQL
from tidewater.session import run_dir
from tidewater.sources.tables import read_table, table_path
from tidewater.sources import topic_archive as archive
from tidewater.sources.topics import assign, assign_all
from tidewater.streaming import jobs
from tidewater.streaming.lookup import RefreshingLookup
from tidewater.streaming.offsets import group_offsets
from tidewater.streaming.runner import keyed_batches, read_batches, run_available, stream_files

CODES_TOPIC = "country_codes"
TEXT_TOPIC = "text_lines"


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "topic_records").schema
    return stream_files(spark, table_path(folder, "topic_records"), schema)


def _enrich_run(spark: SparkSession, folder: str, job: str):
    work = run_dir(spark, job)
    lookup = RefreshingLookup(lambda: load_dictionary(spark, folder), max_age_s=10.0)
    records = assign_all(topic_stream(spark, folder), CODES_TOPIC)
    jobs.enrich_tokens(spark, records, lookup, f"{work}/tokens", f"{work}/checkpoint", f"{work}/metrics")
    return work


def stream_enrich_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every country-code token of the ``country_codes`` stream with its dictionary
    name (null on a miss), the dictionary reloaded whole when empty or 10 s old."""
    work = _enrich_run(spark, folder, "stream_enrich")
    tokens = read_batches(spark, f"{work}/tokens",
                          "topic string, partition int, offset bigint, pos int, code string, name string")
    return tokens.select("topic", "partition", "offset", "pos", "code", "name")


def stream_match_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hit and miss totals of the stream's dictionary lookups, summed over the
    per-batch rows of the metrics table; only a missing name is a miss."""
    work = _enrich_run(spark, folder, "stream_metrics")
    m = read_batches(spark, f"{work}/metrics", "hits bigint, misses bigint, batch_id bigint")
    return m.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("misses"), F.lit(0)).cast("bigint").alias("misses"),
    )


def stream_hourly_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts of the ``text_lines`` stream written under hour folders;
    returns the totals per (hour, word) over all written lines."""
    work = run_dir(spark, "stream_hourly")
    records = assign_all(topic_stream(spark, folder), TEXT_TOPIC)
    jobs.hourly_word_lines(spark, records, f"{work}/out", f"{work}/checkpoint")
    return jobs.read_hourly_word_lines(spark, f"{work}/out")


def stream_resume(spark: SparkSession, folder: str, restarts: int = 2) -> DataFrame:
    """Copy the ``country_codes`` stream into a table, stopping and restarting from the
    checkpoint ``restarts`` times; every record ends up exactly once, even if it is
    delivered again."""
    work = run_dir(spark, "stream_resume")
    for _ in range(restarts + 1):
        records = assign_all(topic_stream(spark, folder), CODES_TOPIC)
        jobs.records_once(spark, records, f"{work}/out", f"{work}/checkpoint")
    copy = read_batches(spark, f"{work}/out", "topic string, partition int, offset bigint, value string")
    return copy.select("topic", "partition", "offset", "value")


def stream_union(spark: SparkSession, folder: str) -> DataFrame:
    """Three streams, each assigned six partitions of ``country_codes`` (0-5, 6-11,
    12-17), merged into one stream and copied to a record-keyed table."""
    work = run_dir(spark, "stream_union")
    parts = [range(0, 6), range(6, 12), range(12, 18)]
    streams = [assign(topic_stream(spark, folder), CODES_TOPIC, list(p)) for p in parts]
    merged = streams[0].unionByName(streams[1]).unionByName(streams[2])
    jobs.keyed_records(spark, merged, f"{work}/out", f"{work}/checkpoint")
    return jobs.latest_per_record(spark, f"{work}/out")


def stream_files_ingest(spark: SparkSession, folder: str,
                        start: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
                        max_age_s: int = 2_592_000, suffix: str = ".txt") -> DataFrame:
    """Lines of landed files taken by suffix and by age at ``start`` (files already
    there count like new ones), streamed from the landed-lines table."""
    work = run_dir(spark, "stream_ingest")
    schema = read_table(spark, folder, "log_lines").schema
    lines = stream_files(spark, table_path(folder, "log_lines"), schema)
    taken = jobs.select_landed_lines(lines, start, max_age_s, suffix)
    run_available(taken, keyed_batches(f"{work}/out", lambda b, i: b.select("path", "line_no", "line")),
                  f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", "path string, line_no int, line string").select(
        "path", "line_no", "line")


# Tokens of one topic's non-null values in SQL, numbered from 0.
_TOKENS_SQL = """
tok AS (
  SELECT topic, partition, "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS code
  FROM (SELECT topic, partition, "offset",
               CASE WHEN decode(value) = '' THEN ['']
                    WHEN rtrim(decode(value), ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(decode(value), ' '), ' ') END AS t
        FROM topic_records WHERE topic = '{topic}' AND value IS NOT NULL))"""

STREAM_ENRICH_REFRESH_SQL = f"""WITH {DICTIONARY_SQL}, {_TOKENS_SQL.format(topic='country_codes')}
SELECT tok.*, dict.name FROM tok LEFT JOIN dict ON tok.code = dict.code"""

STREAM_MATCH_METRICS_SQL = f"""WITH {DICTIONARY_SQL}, {_TOKENS_SQL.format(topic='country_codes')}
SELECT CAST(count(*) FILTER (WHERE dict.code IS NOT NULL) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE dict.code IS NULL) AS BIGINT) AS misses
FROM tok LEFT JOIN dict ON tok.code = dict.code"""

STREAM_HOURLY_SINK_SQL = f"""WITH {_TOKENS_SQL.format(topic='text_lines')}
SELECT strftime(timezone('UTC', r.timestamp), '%Y%m%d%H') AS hour, tok.code AS word, count(*) AS n
FROM tok JOIN topic_records r USING (topic, partition, "offset") GROUP BY 1, 2"""

STREAM_RESUME_SQL = """SELECT topic, partition, "offset", decode(value) AS value FROM topic_records
WHERE topic = 'country_codes'"""

STREAM_UNION_SQL = """SELECT topic, partition, "offset", decode(value) AS value FROM topic_records
WHERE topic = 'country_codes' AND partition BETWEEN 0 AND 17"""

STREAM_FILES_INGEST_SQL = """SELECT path, line_no, line FROM log_lines
WHERE path LIKE '%.txt' AND modified >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 2592000 SECOND"""


def stream_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch cogroup of the space-separated dictionary lines (``.conf``
    files) that arrive in the batch with the batch's word counts over landed
    lines: per code or word, the names and the counts seen in that batch."""
    work = run_dir(spark, "stream_cogroup")
    dict_schema = read_table(spark, folder, "dict_lines").schema
    log_schema = read_table(spark, folder, "log_lines").schema
    dictionary = stream_files(spark, table_path(folder, "dict_lines"), dict_schema).where(
        F.col("path").endswith(".conf")).select(F.col("line").alias("value"))
    text = stream_files(spark, table_path(folder, "log_lines"), log_schema).select(F.col("line").alias("value"))
    jobs.cogroup_dictionary_with_words(spark, dictionary, text, f"{work}/out", f"{work}/checkpoint")
    out = read_batches(spark, f"{work}/out", "key string, names array<string>, counts array<bigint>")
    return out.select("batch", "key", "names", "counts")


STREAM_COGROUP_SQL = """
WITH entries AS (
  SELECT f[1] AS key, f[2] AS name FROM (
    SELECT string_split(line, ' ') AS f FROM dict_lines WHERE path LIKE '%.conf')
  WHERE len(f) >= 2 AND f[1] <> ''),
words AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS key
  FROM log_lines),
counts AS (SELECT key, count(*) AS n FROM words GROUP BY key),
keys AS (SELECT key FROM entries UNION SELECT key FROM counts)
SELECT 0 AS batch, k.key,
       coalesce((SELECT list(name ORDER BY name) FROM entries e WHERE e.key = k.key AND name IS NOT NULL), []) AS names,
       coalesce((SELECT list(n) FROM counts c WHERE c.key = k.key), []) AS counts
FROM keys k
"""


def stream_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per country code of the ``country_codes`` stream, kept in a keyed
    cell table under ``spark_country_<code>``."""
    work = run_dir(spark, "stream_totals")
    records = assign_all(topic_stream(spark, folder), CODES_TOPIC)
    jobs.running_token_totals(spark, records, f"{work}/table", f"{work}/checkpoint", "spark_country_")
    return jobs.read_cell_table(spark, f"{work}/table").select("rowkey", "family", "qualifier", "value")


STREAM_COUNTRY_TOTALS_SQL = f"""WITH {_TOKENS_SQL.format(topic='country_codes')}
SELECT encode('spark_country_' || code) AS rowkey, 'info' AS family, 'count' AS qualifier,
       unhex(printf('%016X', count(*))) AS value
FROM tok GROUP BY code"""


def stream_from_offsets(spark: SparkSession, folder: str, group: str = "wordcount-app", topic: str = TEXT_TOPIC,
                        work: str | None = None) -> DataFrame:
    """Word counts of a topic streamed from where the group's stored offsets left off; the
    source reads nothing below them. The new offsets go to a copy of the commit history in
    ``<work>/ledger``."""
    work = work or run_dir(spark, "stream_from_offsets")
    read_table(spark, folder, "offset_commits").write.parquet(f"{work}/ledger")
    archive.archive_topic(assign_all(read_table(spark, folder, "topic_records"), topic), f"{work}/topic")
    start = dict(group_offsets(spark.read.parquet(f"{work}/ledger"), group, topic).collect())  # one row per topic partition
    records = archive.topic_stream(spark, f"{work}/topic", start)
    jobs.count_unread_words(spark, records, f"{work}/ledger", group, topic, f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


STREAM_FROM_OFFSETS_SQL = f"""WITH {STORED_SQL}, {_TOKENS_SQL.format(topic='text_lines')}
SELECT tok.code AS word, count(*) AS n
FROM tok LEFT JOIN stored s ON s."group" = 'wordcount-app' AND s.topic = tok.topic AND s.partition = tok.partition
WHERE s.next_offset IS NULL OR tok."offset" >= s.next_offset GROUP BY 1"""


def stream_device_latest(spark: SparkSession, folder: str, start: dict[int, int] | None = None, work: str | None = None) -> DataFrame:
    """Each device's newest message of the ``country_codes`` topic, kept in a keyed table
    while the archived topic streams in from the offsets ``start`` (default: the earliest)."""
    work = work or run_dir(spark, "stream_device_latest")
    archive.archive_topic(assign_all(read_table(spark, folder, "topic_records"), CODES_TOPIC), f"{work}/topic")
    jobs.keep_newest_messages(spark, archive.topic_stream(spark, f"{work}/topic", start), f"{work}/table", f"{work}/checkpoint")
    return jobs.device_table(spark, f"{work}/table").read()


STREAM_DEVICE_LATEST_SQL = """
SELECT decode(key) AS device, decode(value) AS value, timestamp, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS place
  FROM topic_records WHERE topic = 'country_codes' AND key IS NOT NULL AND value IS NOT NULL)
WHERE place = 1"""
