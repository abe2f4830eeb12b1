"""Jobs over devices and their packages: a clean install table by day, device profiles,
retention, packages found together, and a report on store categories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.codec import utf8_text
from tidewater.functions.text import is_blank, normalize_null
from tidewater.functions.time import utc_day_millis
from tidewater.operators.activity import ActivityLog
from tidewater.operators.aggregates import frequent_values, group_count
from tidewater.operators.cells import latest_columns, range_scan
from tidewater.operators.joins import lookup_left, name_found, observe_matches
from tidewater.operators.setops import union_all
from tidewater.operators.together import most_together
from tidewater.plans.cells import CURRENT_CELLS_SQL, cell_writes
from tidewater.plans.installs import DICTIONARY_SQL, NORMALIZED_COUNTRY_SQL, catalog_create_load, dictionary, installs
from tidewater.session import run_dir

log = logging.getLogger(__name__)

INSTALL_COLUMNS = ["aid", "pkgname", "uptime", "type", "country", "gpcategory"]


def clean_installs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct install records with a device and a known country, with the country's
    name and the UTC day.

    One pass writes all distinct records under ``out``, replacing earlier output: clean
    ones to ``clean=true/day=...``, the others, unchanged, to the quarantine
    ``clean=false/day=...``. A day is spread over as many files as its size needs. The
    totals of both are logged. Returns the clean records."""
    out = out or run_dir(spark, "clean_installs")
    rows = installs(spark, folder).select(*INSTALL_COLUMNS).distinct()
    named = lookup_left(rows, dictionary(spark, folder), "country", "code", ["name"])
    known = normalize_null("aid").isNotNull() & normalize_null("country").isNotNull() & name_found(F.col("name"))
    judged = named.withColumns({"clean": F.coalesce(known, F.lit(False)), "day": utc_day_millis("uptime")})
    observed, totals = observe_matches(judged, F.col("clean"), "clean_installs")
    table = observed.select(*INSTALL_COLUMNS, F.when(F.col("clean"), F.col("name")).alias("country_name"), "clean", "day")
    table.hint("rebalance", F.col("clean"), F.col("day")).write.mode("overwrite").partitionBy("clean", "day").parquet(out)
    log.info("clean_installs clean=%s rejected=%s", totals.get["hits"], totals.get["misses"])
    return spark.read.schema(table.schema).parquet(out).where("clean").drop("clean")


CLEAN_INSTALLS_SQL = f"""
WITH {DICTIONARY_SQL}
SELECT i.*, d.name AS country_name, CAST(timezone('UTC', make_timestamptz(i.uptime * 1000)) AS DATE) AS day
FROM (SELECT DISTINCT * FROM install_status) i JOIN dict d ON d.code = i.country
WHERE d.name <> '' AND ({NORMALIZED_COUNTRY_SQL}) IS NOT NULL
  AND NOT (i.aid IS NULL OR regexp_full_match(i.aid, '[\\x00-\\x20]*') OR lower(i.aid) = 'null')
"""


def device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's install history with the name, country and age stored for it under
    the row key ``user_<aid>``; nulls where nothing is stored.

    Installs are counted per device and package first, so a device with very many rows
    leaves each task as a few. Only profile cells are read from the write log; they are
    gathered by the device in their row key, so that the join sends neither side again."""
    per_package = installs(spark, folder).where(F.col("aid").isNotNull()).groupBy("aid", "pkgname").agg(
        F.count(F.lit(1)).alias("n"), F.max("uptime").alias("seen"))
    devices = per_package.groupBy("aid").agg(
        F.sum("n").alias("installs"), F.count("pkgname").alias("packages"), F.max("seen").alias("last_seen"))
    stored = range_scan(cell_writes(spark, folder), "info", b"user_", b"user`")
    by_device = stored.withColumn("rowkey", utf8_text(F.substr("rowkey", F.lit(len("user_") + 1)))).where(F.col("rowkey").isNotNull())
    profiles = latest_columns(by_device, "info", {"name": "string", "country": "string", "age": "int"})
    return devices.join(profiles.withColumnRenamed("rowkey", "aid"), "aid", "left")


DEVICE_PROFILES_SQL = f"""
WITH {CURRENT_CELLS_SQL},
devices AS (
  SELECT aid, count(*) AS installs, count(DISTINCT pkgname) AS packages, max(uptime) AS last_seen
  FROM install_status WHERE aid IS NOT NULL GROUP BY aid),
info AS (SELECT * FROM current_cells WHERE family = 'info')
SELECT d.*, try(decode(n.value)) AS name, try(decode(c.value)) AS country,
       CASE WHEN octet_length(a.value) = 4 THEN
         CAST(('0x' || hex(a.value))::BIGINT - CASE WHEN hex(a.value) >= '80000000' THEN 4294967296 ELSE 0 END AS INTEGER) END AS age
FROM devices d
LEFT JOIN info n ON n.rowkey = encode('user_' || d.aid) AND n.qualifier = 'name'
LEFT JOIN info c ON c.rowkey = encode('user_' || d.aid) AND c.qualifier = 'country'
LEFT JOIN info a ON a.rowkey = encode('user_' || d.aid) AND a.qualifier = 'age'
"""


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the devices first seen on a day, how many are seen on each later day.

    A device's days are gathered map-side as a set, which the number of days bounds."""
    rows = installs(spark, folder).where(F.col("aid").isNotNull())
    days = rows.groupBy("aid").agg(F.collect_set(utc_day_millis("uptime")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort", cohort).withColumn("share", F.col("devices") / F.col("cohort"))


DEVICE_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT aid, CAST(timezone('UTC', make_timestamptz(uptime * 1000)) AS DATE) AS day
                FROM install_status WHERE aid IS NOT NULL),
firsts AS (SELECT aid, min(day) AS first_day FROM active GROUP BY aid),
cohorts AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS devices, cohort, count(*) / cohort AS share
FROM active JOIN firsts USING (aid) JOIN cohorts USING (first_day) GROUP BY first_day, day, cohort
"""


# Packages that one task pairs with the others at once.
PAIRED_AT_ONCE = 1024


def packages_installed_together(spark: SparkSession, folder: str, partners: int = 3) -> DataFrame:
    """For each package, the packages found on the most of the same devices.

    Every device counts, however many packages it has; its pairs are counted where they are
    made, so what is sent between tasks grows with the packages of devices, not their pairs."""
    held = installs(spark, folder).where(F.col("aid").isNotNull()).select("aid", "pkgname")
    return most_together(held, "aid", "pkgname", partners, PAIRED_AT_ONCE).withColumnRenamed("groups", "devices")


PACKAGES_INSTALLED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT aid, pkgname FROM install_status WHERE aid IS NOT NULL),
shared AS (SELECT a.pkgname, b.pkgname AS other, count(*) AS devices
           FROM held a JOIN held b ON a.aid = b.aid AND a.pkgname <> b.pkgname GROUP BY 1, 2)
SELECT pkgname, CAST(rk AS INTEGER) AS rank, other, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY pkgname ORDER BY devices DESC, other) AS rk FROM shared) WHERE rk <= 3
"""


CATEGORY_REPORT = """
WITH packages AS (SELECT gpcategory, pkgname, count(*) AS n FROM {installs} GROUP BY gpcategory, pkgname),
     devices AS (SELECT gpcategory, count(*) AS devices FROM (SELECT DISTINCT gpcategory, aid FROM {installs}) GROUP BY gpcategory),
     leading AS (SELECT gpcategory, sum(n) AS installs, count(*) AS packages, min(struct(-n, pkgname)) AS top
                 FROM packages GROUP BY gpcategory)
SELECT l.gpcategory, l.installs, d.devices, l.packages, l.top.pkgname AS top_package, -l.top.col1 AS top_installs
FROM leading l JOIN devices d ON l.gpcategory <=> d.gpcategory
"""


def catalog_category_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the install records into a new catalog table and report on it in SQL: rows,
    devices (null is one more), packages and the leading package of each store category.
    The report is written to ``out``, replacing an earlier one."""
    out = out or run_dir(spark, "category_report")
    spark.sql(CATEGORY_REPORT, installs=catalog_create_load(spark, folder, runs=1)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CATALOG_CATEGORY_REPORT_SQL = """
WITH ranked AS (SELECT gpcategory, pkgname, count(*) AS n,
                       row_number() OVER (PARTITION BY gpcategory ORDER BY count(*) DESC, pkgname) AS rk
                FROM install_status GROUP BY 1, 2)
SELECT i.gpcategory, count(*) AS installs, count(DISTINCT aid) + max(CASE WHEN aid IS NULL THEN 1 ELSE 0 END) AS devices,
       count(DISTINCT i.pkgname) AS packages, any_value(r.pkgname) AS top_package, any_value(r.n) AS top_installs
FROM install_status i JOIN ranked r ON r.rk = 1 AND r.gpcategory IS NOT DISTINCT FROM i.gpcategory
GROUP BY i.gpcategory
"""


def active_devices(spark: SparkSession, folder: str, deliveries: int = 2) -> DataFrame:
    """Devices active on each UTC day, in the seven days up to it, and ever. The install
    records are added in several deliveries, none of which reads the earlier ones again."""
    log, rows = ActivityLog(spark, run_dir(spark, "active_devices")), installs(spark, folder)
    for number in range(deliveries):
        delivery = rows.where(F.pmod(F.xxhash64("pkgname", "uptime"), F.lit(deliveries)) == number)
        log.add(delivery.select(F.col("aid").alias("member"), utc_day_millis("uptime").alias("day")))
    return log.report()


ACTIVE_DEVICES_SQL = """
WITH seen AS (SELECT DISTINCT aid, CAST(timezone('UTC', make_timestamptz(uptime * 1000)) AS DATE) AS day FROM install_status WHERE aid IS NOT NULL),
days AS (SELECT DISTINCT day FROM seen)
SELECT d.day, count(DISTINCT aid) FILTER (WHERE s.day = d.day) AS active, count(DISTINCT aid) FILTER (WHERE s.day > d.day - 7) AS active_7d,
       count(DISTINCT aid) AS so_far
FROM days d JOIN seen s ON s.day <= d.day GROUP BY d.day"""


def steps_by_day(rows: DataFrame) -> DataFrame:
    """Each row with the country before it on the same device, ``from_country``. Rows are
    looked at by device and day, so that a device with very many rows is dealt over many
    tasks; a day's first row follows the device's last country of an earlier day."""
    day = F.coalesce(utc_day_millis("uptime"), F.lit("0001-01-01").cast("date"))  # rows without a time come first
    rows = rows.withColumn("day", day).distinct().repartition("aid", "day")  # sent once for both uses
    today, earlier = Window.partitionBy("aid", "day").orderBy("uptime", "country"), Window.partitionBy("aid").orderBy("day")
    days = rows.groupBy("aid", "day").agg(F.max(F.struct("uptime", "country")).alias("last")).select(
        "aid", "day", F.lag("last.country").over(earlier).alias("before"))
    return rows.join(days, ["aid", "day"]).withColumn("from_country", F.coalesce(F.lag("country").over(today), "before")).drop("day", "before")


def country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How often devices turn up in another country than before, by pair of countries:
    ``moves``, and how many ``devices`` made them.

    A device's rows meet in one task, which also counts its moves; only the few devices with
    a large share of all rows are looked at day by day. A row without a time is no move, but
    can be where the next one starts."""
    usable = ~is_blank("country") & (F.lower("country") != "null")
    rows = installs(spark, folder).where(F.col("aid").isNotNull() & usable).select("aid", "uptime", "country")
    busy = F.broadcast(frequent_values(installs(spark, folder), "aid"))
    before = F.lag("country").over(Window.partitionBy("aid").orderBy("uptime", "country"))
    moved = lambda steps: steps.where("uptime IS NOT NULL AND from_country <> country").withColumnRenamed("country", "to_country")
    pairs = ["from_country", "to_country"]
    nth = F.row_number().over(Window.partitionBy("aid", *pairs).orderBy("uptime"))  # sorts rather than hold every device's moves
    usual = moved(rows.join(busy, "aid", "left_anti").withColumn("from_country", before)).select(*pairs, F.lit(1).alias("n"), (nth == 1).cast("int").alias("first"))
    often = group_count(moved(steps_by_day(rows.join(busy, "aid", "left_semi"))), ["aid", *pairs]).select(*pairs, "n", F.lit(1).alias("first"))
    return union_all(usual, often).groupBy(*pairs).agg(F.sum("n").alias("moves"), F.sum("first").alias("devices"))


COUNTRY_MOVES_SQL = """
WITH rows AS (SELECT DISTINCT aid, uptime, country FROM install_status
              WHERE aid IS NOT NULL AND country IS NOT NULL AND NOT regexp_full_match(country, '[\\x00-\\x20]*') AND lower(country) <> 'null'),
steps AS (SELECT aid, lag(country) OVER (PARTITION BY aid ORDER BY uptime, country) AS from_country, country AS to_country FROM rows)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT aid) AS devices FROM steps WHERE from_country <> to_country GROUP BY 1, 2"""
