"""Jobs over the crawl seed table (``web_seeds``) and its queue (``seed_queue``).

Digests (``md5``) compare exactly, so an upper-cased digest is a different key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day
from tidewater.operators import aggregates as agg
from tidewater.operators import setops
from tidewater.operators.joins import cogroup
from tidewater.operators.ranking import global_positions
from tidewater.operators.sampling import sample_rows
from tidewater.session import run_dir
from tidewater.sources.catalog import create_database, save_bucketed
from tidewater.sources.tables import read_table


def web_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_seeds")


def seed_queue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seed_queue")


def seed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds joined with their queue entries on the exact digest. Both sides grow
    with the crawl, so this is a shuffled join; a seed queued very often is split
    by adaptive skew handling rather than sent to one task."""
    s = web_seeds(spark, folder).select("md5", "host", "url", "status")
    q = seed_queue(spark, folder).select("md5", "priority", "enqueued", "source")
    return s.join(q, "md5", "inner").select("md5", "host", "url", "status", "priority", "enqueued", "source")


SEED_JOIN_SQL = """
SELECT s.md5, s.host, s.url, s.status, q.priority, q.enqueued, q.source
FROM web_seeds s JOIN seed_queue q ON s.md5 = q.md5
"""


def seeds_with_queue(spark: SparkSession, folder: str) -> DataFrame:
    """For every digest on either side, its seed URLs and queue priorities (both
    ascending, null priorities dropped); an absent side gives an empty list."""
    return cogroup(web_seeds(spark, folder), seed_queue(spark, folder), "md5", "url", "priority",
                   "urls", "priorities")


SEEDS_WITH_QUEUE_SQL = """
WITH k AS (SELECT md5 FROM web_seeds UNION SELECT md5 FROM seed_queue)
SELECT k.md5,
       coalesce((SELECT list(url ORDER BY url) FROM web_seeds s WHERE s.md5 = k.md5), []) AS urls,
       coalesce((SELECT list(priority ORDER BY priority) FROM seed_queue q
                 WHERE q.md5 = k.md5 AND priority IS NOT NULL), []) AS priorities
FROM k
"""


def priorities_per_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every queue priority per digest, ascending with nulls first, and the row
    count. Priorities are counted per (digest, priority) before the lists are
    built, so a digest queued very often stays a few rows in the shuffle."""
    return agg.sorted_multiset(seed_queue(spark, folder), ["md5"], "priority", "priorities", "n")


PRIORITIES_PER_DIGEST_SQL = """
SELECT md5, list(priority ORDER BY priority NULLS FIRST) AS priorities, count(*) AS n
FROM seed_queue GROUP BY md5
"""


def daily_max_priority_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the sum over UTC days of the day's greatest priority, each day
    seeded with 0."""
    q = seed_queue(spark, folder)
    return agg.bucket_max_sum(q, "source", utc_day(F.col("enqueued")), "priority", zero=0)


DAILY_MAX_PRIORITY_SUM_SQL = """
SELECT source, CAST(sum(m) AS BIGINT) AS total FROM (
  SELECT source, CAST(timezone('UTC', enqueued) AS DATE) AS d, greatest(0, coalesce(max(priority), 0)) AS m
  FROM seed_queue GROUP BY 1, 2) GROUP BY source
"""


def daily_priority_fold(spark: SparkSession, folder: str, zero: int = 1) -> DataFrame:
    """Per source, the sum over UTC days of ``zero`` plus the day's priorities: a
    fold whose zero value is applied once per day."""
    q = seed_queue(spark, folder)
    return agg.bucket_fold_sum(q, "source", utc_day(F.col("enqueued")), "priority", zero=zero)


DAILY_PRIORITY_FOLD_SQL = """
SELECT source, CAST(sum(f) AS BIGINT) AS total FROM (
  SELECT source, CAST(timezone('UTC', enqueued) AS DATE) AS d, 1 + coalesce(sum(priority), 0) AS f
  FROM seed_queue GROUP BY 1, 2) GROUP BY source
"""


def _by_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return seed_queue(spark, folder).where(F.col("source") == source).select("md5")


def queued_union(spark: SparkSession, folder: str) -> DataFrame:
    """Digests queued from sitemaps and from links, repeats kept."""
    return setops.union_all(_by_source(spark, folder, "sitemap"), _by_source(spark, folder, "link"))


QUEUED_UNION_SQL = """
SELECT md5 FROM seed_queue WHERE source = 'sitemap'
UNION ALL SELECT md5 FROM seed_queue WHERE source = 'link'
"""


def queued_by_both(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct digests queued both from sitemaps and from links."""
    return setops.intersect_distinct(_by_source(spark, folder, "sitemap"), _by_source(spark, folder, "link"))


QUEUED_BY_BOTH_SQL = """
SELECT md5 FROM seed_queue WHERE source = 'sitemap'
INTERSECT SELECT md5 FROM seed_queue WHERE source = 'link'
"""


def queued_only_from_sitemaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sitemap queue rows whose digest was never queued from a link; repeats kept."""
    return setops.subtract_keep_repeats(_by_source(spark, folder, "sitemap"), _by_source(spark, folder, "link"))


QUEUED_ONLY_FROM_SITEMAPS_SQL = """
SELECT md5 FROM seed_queue a WHERE source = 'sitemap'
  AND NOT EXISTS (SELECT 1 FROM seed_queue b WHERE b.source = 'link' AND b.md5 = a.md5)
"""


def priority_total_while_writing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the queue out and obtain the priority total and row count from that
    same pass, as observed metrics of the write."""
    out = out or run_dir(spark, "queue_copy")
    observed, obs = agg.observed_sum(seed_queue(spark, folder), "priority", "queue_priority")
    observed.write.mode("overwrite").parquet(out)
    m = obs.get
    return spark.createDataFrame([(int(m["total"]), int(m["rows"]))], "total bigint, rows bigint")


PRIORITY_TOTAL_SQL = """
SELECT CAST(coalesce(sum(priority), 0) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS rows FROM seed_queue
"""


def redrawn_seeds(spark: SparkSession, folder: str, fraction: float = 1, seed: int = 4) -> DataFrame:
    """Crawl seeds drawn with replacement, each ``fraction`` times on average."""
    return sample_rows(web_seeds(spark, folder), fraction, seed, with_replacement=True)


def save_crawl_tables(spark: SparkSession, folder: str, database: str, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """The seeds, and for each queued digest its greatest priority and earliest entry, as
    catalog tables in equal buckets of the lower-case digest. Queue entries are combined
    first, so a seed that is queued very often is a single row."""
    digest = F.lower("md5").alias("digest")
    entries = seed_queue(spark, folder).groupBy(digest).agg(F.max("priority").alias("priority"), F.min("enqueued").alias("enqueued"))
    seeds = web_seeds(spark, folder).select(digest, "md5", "url", F.lower("host").alias("host"))
    return save_bucketed(seeds, database, "seeds", "digest", buckets), save_bucketed(entries, database, "entries", "digest", buckets)


def crawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to crawl: every queued seed once, hosts taking turns, each host's
    most urgent seeds first.

    Seeds and entries lie in equal buckets and are joined without a shuffle. A seed's turn
    is its place in a sort of all seeds by host, less its host's first place, so that a host
    with very many seeds is sorted by many tasks."""
    location = run_dir(spark, "crawl_plan")
    database = f"crawl_{location.rpartition('/')[2]}"
    create_database(spark, database, location)
    seeds, entries = save_crawl_tables(spark, folder, database)
    urgency = [F.desc("priority"), F.asc("enqueued"), F.asc("md5")]
    by_host = global_positions(seeds.join(entries, "digest").drop("digest"), [F.asc("host"), *urgency], "place")
    first = by_host.groupBy("host").agg(F.min("place").alias("first")).withColumnRenamed("host", "of_host")
    turns = by_host.join(first, F.col("host").eqNullSafe(F.col("of_host"))).withColumn("turn", F.col("place") - F.col("first") + 1)
    planned = global_positions(turns.select("turn", "host", "md5", "url", "priority", "enqueued"), [F.asc("turn"), *urgency], "pos")
    return planned.select("pos", "turn", "host", "md5", "url", "priority", "enqueued")


CRAWL_PLAN_SQL = """
WITH entries AS (SELECT lower(md5) AS digest, max(priority) AS priority, min(enqueued) AS enqueued FROM seed_queue GROUP BY 1),
turns AS (SELECT row_number() OVER (PARTITION BY lower(host) ORDER BY priority DESC, enqueued, md5) AS turn, lower(host) AS host,
                 md5, url, priority, enqueued FROM web_seeds JOIN entries ON digest = lower(md5))
SELECT row_number() OVER (ORDER BY turn, priority DESC, enqueued, md5) AS pos, * FROM turns"""
