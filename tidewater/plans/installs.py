"""Jobs over the app-install status table and the country dictionary.

``install_status`` holds one record per device, package and time; ``dict_lines``
holds the raw lines of the country code-to-name dictionary files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import is_blank, normalize_null, prefixed, tab_join
from tidewater.functions.time import format_hour_index, hour_index_millis
from tidewater.operators import aggregates as agg
from tidewater.operators.joins import lookup_left, match_totals, name_found, observe_matches, sized_broadcast
from tidewater.operators.layout import checkpoint_result
from tidewater.operators.ranking import top_n_per_group
from tidewater.session import run_dir
from tidewater.sources.dictionary import dictionary_from_lines
from tidewater.sources.files import read_declared, write_json, write_orc, write_text
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared layout of the install table, by position.
INSTALL_SCHEMA = "aid string, pkgname string, uptime bigint, type int, country string, gpcategory string"


def installs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "install_status")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary_from_lines(read_table(spark, folder, "dict_lines"))


# The dictionary as SQL: split on the file's separator, drop lines without one or
# with an empty code, keep the latest (modified, path, line_no) entry per code.
DICTIONARY_SQL = """
dict_fields AS (
  SELECT path, modified, line_no,
         CASE WHEN path LIKE '%.dat' THEN string_split(line, chr(9))
              WHEN path LIKE '%.conf' THEN string_split(line, ' ') END AS f
  FROM dict_lines
),
dict_entries AS (
  SELECT f[1] AS code, f[2] AS name, modified, path, line_no
  FROM dict_fields WHERE len(f) >= 2 AND f[1] <> ''
),
dict AS (
  SELECT code, name FROM (
    SELECT *, row_number() OVER (PARTITION BY code
                                 ORDER BY modified DESC, path DESC, line_no DESC) AS rk
    FROM dict_entries) WHERE rk = 1
)"""

# Country as SQL: null when blank or any-case 'null', otherwise unchanged.
NORMALIZED_COUNTRY_SQL = """CASE WHEN country IS NULL
            OR regexp_full_match(country, '[\\x00-\\x20]*')
            OR lower(country) = 'null' THEN NULL ELSE country END"""


# ---------------------------------------------------------------- ranking reports

def top_packages_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """For each country name, the three packages with the most install records.

    Install rows join the dictionary (entries with an empty name dropped) on the
    exact country code through a size-checked broadcast, so the large table is never
    shuffled for the join. Counts per (name, package) aggregate map-side first; two
    codes with one name pool their counts. Ranks break ties by package name.
    """
    entries = dictionary(spark, folder).where(F.col("name") != "")
    facts = installs(spark, folder).select("country", "pkgname")
    joined = facts.join(sized_broadcast(entries), facts["country"] == entries["code"], "inner")
    counts = agg.group_count(joined, ["name", "pkgname"])
    ranked = top_n_per_group(counts, ["name"], [F.desc("n"), F.asc("pkgname")], 3, "rn")
    return ranked.select("name", "pkgname", "n", F.col("rn").cast("int"))


TOP_PACKAGES_PER_COUNTRY_SQL = f"""
WITH {DICTIONARY_SQL}
SELECT name, pkgname, n, CAST(rn AS INTEGER) AS rn FROM (
  SELECT name, pkgname, n,
         row_number() OVER (PARTITION BY name ORDER BY n DESC, pkgname) AS rn
  FROM (SELECT d.name, i.pkgname, count(*) AS n
        FROM install_status i JOIN dict d ON i.country = d.code
        WHERE d.name <> ''
        GROUP BY d.name, i.pkgname))
WHERE rn <= 3
"""


def top_packages_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """The three packages with the most records for each raw country value
    (null is a group); ties broken by package name."""
    counts = agg.group_count(installs(spark, folder), ["country", "pkgname"])
    ranked = top_n_per_group(counts, ["country"], [F.desc("n"), F.asc("pkgname")], 3)
    return ranked.select("country", "pkgname", "n", F.col("rank").cast("int"))


TOP_PACKAGES_PER_CODE_SQL = """
SELECT country, pkgname, n, CAST(rk AS INTEGER) AS rank FROM (
  SELECT country, pkgname, n,
         row_number() OVER (PARTITION BY country ORDER BY n DESC, pkgname) AS rk
  FROM (SELECT country, pkgname, count(*) AS n FROM install_status GROUP BY ALL))
WHERE rk <= 3
"""


# ---------------------------------------------------------------- enrichment

def _enriched(spark: SparkSession, folder: str, installs_df: DataFrame | None = None) -> DataFrame:
    facts = installs_df if installs_df is not None else installs(spark, folder)
    facts = facts.withColumn("country", normalize_null("country"))
    return lookup_left(facts, dictionary(spark, folder), "country", "code", ["name"])


def enrich_installs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Enrich install records with their country name and write them as ORC.

    The install table is read under its declared column order and types; the
    country is null-normalised and looked up in the dictionary (one broadcast hash
    join, no shuffle of the facts). Hits and misses are counted as observed metrics
    of the same pass that writes the hits as Snappy ORC, replacing earlier output.
    Returns the written rows ``(countryCode, countryName)``; the totals are logged
    and written beside the output as a one-row JSON folder ``_totals``.
    """
    out = out or run_dir(spark, "enrich_installs")
    declared = read_declared(installs(spark, folder), INSTALL_SCHEMA)
    joined = _enriched(spark, folder, declared)
    observed, obs = observe_matches(joined, name_found(F.col("name")))
    hits = observed.where(name_found(F.col("name"))).select(
        F.col("country").alias("countryCode"), F.col("name").alias("countryName")
    )
    write_orc(hits, f"{out}/data", compression="snappy")
    totals = obs.get
    log.info("enrich_installs hits=%s misses=%s", totals.get("hits"), totals.get("misses"))
    spark.createDataFrame([(int(totals["hits"]), int(totals["misses"]))], "hits bigint, misses bigint") \
        .coalesce(1).write.mode("overwrite").json(f"{out}/_totals")
    return spark.read.orc(f"{out}/data")


ENRICH_INSTALLS_SQL = f"""
WITH {DICTIONARY_SQL},
facts AS (SELECT {NORMALIZED_COUNTRY_SQL} AS country FROM install_status)
SELECT f.country AS countryCode, d.name AS countryName
FROM facts f JOIN dict d ON f.country = d.code
WHERE d.name <> ''
"""


def enrich_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of install records that did and did not find a non-empty dictionary
    name for their (null-normalised) country."""
    return match_totals(_enriched(spark, folder), name_found(F.col("name")))


ENRICH_METRICS_SQL = f"""
WITH {DICTIONARY_SQL},
facts AS (SELECT {NORMALIZED_COUNTRY_SQL} AS country FROM install_status),
j AS (SELECT d.name FROM facts f LEFT JOIN dict d ON f.country = d.code)
SELECT CAST(count(*) FILTER (WHERE name IS NOT NULL AND name <> '') AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE name IS NULL OR name = '') AS BIGINT) AS misses
FROM j
"""


def lookup_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every install record with the dictionary name of its raw country, null on a
    miss; an empty name stays ''. One output row per input row."""
    facts = installs(spark, folder).select("aid", "pkgname", "country")
    return lookup_left(facts, dictionary(spark, folder), "country", "code", ["name"])


LOOKUP_COUNTRY_NAMES_SQL = f"""
WITH {DICTIONARY_SQL}
SELECT i.aid, i.pkgname, i.country, d.name
FROM install_status i LEFT JOIN dict d ON i.country = d.code
"""


# ---------------------------------------------------------------- device reports

def devices_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Give each device (null aid is one device) the country of its latest record -
    greatest uptime, ties by greatest country, null lowest - and count devices per
    country. The latest pick is a hash aggregate over packed (uptime, country rank)
    longs, combined map-side, so a very busy device costs one row per task."""
    latest = agg.time_extremes(installs(spark, folder), ["aid"], "uptime", "country", first=False)
    return agg.group_count(latest.select(F.col("last_country").alias("country")), ["country"], "devices")


DEVICES_PER_COUNTRY_SQL = """
SELECT country, count(*) AS devices FROM (
  SELECT aid, country, row_number() OVER (PARTITION BY aid
           ORDER BY uptime DESC, country DESC NULLS LAST) AS rk
  FROM install_status) WHERE rk = 1
GROUP BY country
"""


def device_first_last_country(spark: SparkSession, folder: str) -> DataFrame:
    """For each device its earliest and latest country by record time (ties by the
    smaller or greater country, null lowest), with those record times."""
    res = agg.time_extremes(installs(spark, folder), ["aid"], "uptime", "country")
    return res.select("aid", "first_country", "first_uptime", "last_country", "last_uptime")


DEVICE_FIRST_LAST_COUNTRY_SQL = """
SELECT f.aid, f.country AS first_country, f.uptime AS first_uptime,
       l.country AS last_country, l.uptime AS last_uptime
FROM (SELECT aid, country, uptime, row_number() OVER (PARTITION BY aid
        ORDER BY uptime ASC, country ASC NULLS FIRST) AS rk FROM install_status) f
JOIN (SELECT aid, country, uptime, row_number() OVER (PARTITION BY aid
        ORDER BY uptime DESC, country DESC NULLS LAST) AS rk FROM install_status) l
  ON f.aid IS NOT DISTINCT FROM l.aid
WHERE f.rk = 1 AND l.rk = 1
"""


def count_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct devices, a null device counting as one group."""
    return agg.count_groups(installs(spark, folder), ["aid"])


COUNT_DEVICE_GROUPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT aid FROM install_status)
"""


def approx_devices_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per raw country value, for tables too large for
    an exact distinct: a HyperLogLog++ sketch per country (1% relative standard
    error), merged across tasks. Null devices are not counted."""
    return agg.approx_distinct_by(installs(spark, folder), ["country"], "aid", "devices_est")


def distinct_device_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (device, store category) pairs; null is a value."""
    return installs(spark, folder).select("aid", "gpcategory").distinct()


DISTINCT_DEVICE_CATEGORIES_SQL = "SELECT DISTINCT aid, gpcategory FROM install_status"


# ---------------------------------------------------------------- counts and profiles

def installs_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Records per raw country value; null is a key."""
    return agg.group_count(installs(spark, folder), ["country"])


INSTALLS_PER_COUNTRY_SQL = "SELECT country, count(*) AS n FROM install_status GROUP BY country"


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw country value with its null-normalised form and row count."""
    counts = agg.group_count(installs(spark, folder), ["country"])
    return counts.select("country", normalize_null("country").alias("normalized"), "n")


NORMALIZE_COUNTRY_SQL = f"""
SELECT country, {NORMALIZED_COUNTRY_SQL} AS normalized, count(*) AS n
FROM install_status GROUP BY country
"""


def empty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Empty (null or blank) values per string column of the install table, and the
    row count, in one pass."""
    df = installs(spark, folder)
    return df.agg(
        *[F.count_if(is_blank(c)).cast("bigint").alias(f"empty_{c}")
          for c in ["aid", "pkgname", "country", "gpcategory"]],
        F.count(F.lit(1)).alias("rows"),
    )


EMPTY_COUNTS_SQL = """
SELECT """ + ",\n       ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR regexp_full_match({c}, '[\\x00-\\x20]*')) AS BIGINT) AS empty_{c}"
    for c in ["aid", "pkgname", "country", "gpcategory"]
) + """,
       CAST(count(*) AS BIGINT) AS rows
FROM install_status
"""


def type_mean_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean of install type per store category from a (sum, count)
    combiner, truncated toward zero."""
    return agg.integer_mean(installs(spark, folder), "gpcategory", "type")


TYPE_MEAN_BY_CATEGORY_SQL = """
SELECT gpcategory, CAST(sum(type) AS BIGINT) AS total, count(type) AS n,
       CAST(CASE WHEN count(type) > 0 THEN trunc(sum(type) / count(type)) END AS BIGINT) AS mean
FROM install_status GROUP BY gpcategory
"""


def hourly_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC hour of their own uptime, written ``yyyyMMddHH``. Rows are
    counted per integer hour and each hour is formatted once, after the count."""
    df = installs(spark, folder).select(hour_index_millis("uptime").alias("h"))
    counts = agg.group_count(df, ["h"])
    return counts.select(format_hour_index("h").alias("hour"), "n")


HOURLY_INSTALLS_SQL = """
SELECT strftime(make_timestamp(uptime * 1000), '%Y%m%d%H') AS hour, count(*) AS n
FROM install_status GROUP BY 1
"""


def package_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Per package its bulk-load row key and the distinct install types seen for it,
    ascending and comma-joined."""
    df = installs(spark, folder).select("pkgname", "type").distinct()
    per_pkg = df.groupBy("pkgname").agg(F.sort_array(F.collect_list("type")).alias("types"))
    return per_pkg.select(
        "pkgname",
        prefixed("spark_bulk_", F.col("pkgname")).alias("bulk_key"),
        F.array_join(F.transform("types", lambda t: t.cast("string")), ",").alias("types"),
    )


PACKAGE_TEMPLATES_SQL = """
SELECT pkgname, 'spark_bulk_' || pkgname AS bulk_key,
       string_agg(CAST(type AS VARCHAR), ',' ORDER BY type) AS types
FROM (SELECT DISTINCT pkgname, type FROM install_status) GROUP BY pkgname
"""


def select_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Country and package of every record under the names ``local`` and ``pkg``."""
    return installs(spark, folder).select(F.col("country").alias("local"), F.col("pkgname").alias("pkg"))


SELECT_ALIAS_SQL = "SELECT country AS local, pkgname AS pkg FROM install_status"


def sample_installs(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Seeded sample of install records without replacement.

    Each row is kept when a seeded hash of its content, with its rank among equal
    rows, falls under ``fraction``; the choice depends on the data only, so the same
    seed gives the same rows however the table is partitioned.
    """
    from tidewater.operators.sampling import stable_sample

    return stable_sample(installs(spark, folder), fraction, seed)


# ---------------------------------------------------------------- rare groups

def _rare_countries(spark: SparkSession, folder: str) -> DataFrame:
    counts = agg.group_count(installs(spark, folder), ["country"], "nums")
    return counts.where(F.col("nums") < 3)


def rare_groups_text(spark: SparkSession, folder: str, out: str | None = None, limit: int = 2) -> DataFrame:
    """Countries with fewer than three records, at most ``limit`` of them, written as
    ``country<TAB>count`` text lines (a null country gives a null line), replacing
    earlier output. Returns the written lines."""
    out = out or run_dir(spark, "rare_groups_text")
    rare = _rare_countries(spark, folder).orderBy("nums", "country").limit(limit)
    lines = checkpoint_result(rare.select(tab_join(F.col("country"), F.col("nums").cast("string")).alias("line")))
    write_text(lines, out)
    return lines


def rare_groups_export(spark: SparkSession, folder: str, out: str | None = None, limit: int = 10) -> DataFrame:
    """Countries with fewer than three records, at most ``limit``, computed once,
    persisted, and written identically to ORC and JSON lines (each replacing earlier
    output). Returns the ORC copy."""
    from tidewater.operators.layout import fan_out

    out = out or run_dir(spark, "rare_groups_export")
    rare = _rare_countries(spark, folder).orderBy("nums", "country").limit(limit)
    fan_out(rare, lambda df: write_orc(df, f"{out}/orc"), lambda df: write_json(df, f"{out}/json"))
    return spark.read.orc(f"{out}/orc")


# ---------------------------------------------------------------- publishing

def country_messages(spark: SparkSession, folder: str, topic: str = "country_codes",
                     partition: int | None = None, archive: str | None = None,
                     live_options: dict | None = None) -> DataFrame:
    """Publish the null-normalised country code of each record as a keyless message;
    rows with no country give no message. With ``live_options`` the messages go to
    a live topic; otherwise they are appended to a topic archive folder. Returns
    the messages sent."""
    from tidewater.sources.topics import append_to_archive, publish, to_messages

    df = installs(spark, folder).select(normalize_null("country").alias("country"))
    messages = to_messages(df.where(F.col("country").isNotNull()), topic, F.col("country"), partition=partition)
    if live_options:
        publish(messages, live_options)
        return messages
    archive = archive or run_dir(spark, "published")
    append_to_archive(messages, archive)
    return spark.read.parquet(archive)


COUNTRY_MESSAGES_SQL = f"""
SELECT 'country_codes' AS topic, CAST(NULL AS BLOB) AS key, encode(country) AS value,
       CAST(NULL AS INTEGER) AS partition
FROM (SELECT {NORMALIZED_COUNTRY_SQL} AS country FROM install_status) WHERE country IS NOT NULL
"""


# ---------------------------------------------------------------- catalog

def catalog_create_load(spark: SparkSession, folder: str, database: str | None = None,
                        table: str = "install_status_orc", runs: int = 2) -> DataFrame:
    """Create the database and the commented ORC install table when absent, then
    append the install file; each of ``runs`` runs does both, so rows accumulate. Without
    a ``database`` name a new one is made up, so the table starts empty.
    Returns the table's content."""
    from tidewater.sources.catalog import INSTALL_COLUMNS, append_rows, create_database, create_table

    location = run_dir(spark, "catalog")
    database = database or f"apps_{location.rpartition('/')[2]}"
    for _ in range(runs):
        create_database(spark, database, location)
        create_table(spark, database, table, INSTALL_COLUMNS, comment="app install status records")
        append_rows(installs(spark, folder).select(*[c for c, _, _ in INSTALL_COLUMNS]), database, table)
    return spark.table(f"`{database}`.`{table}`")


CATALOG_CREATE_LOAD_SQL = "SELECT * FROM install_status UNION ALL SELECT * FROM install_status"
