"""Hand-built cases for the dictionary, device and distinct-count rules.
The dictionary lines and install rows below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.aggregates import count_groups, group_count, last_by_key
from tidewater.operators.joins import lookup_left, match_totals, name_found
from tidewater.sources.dictionary import dictionary_from_lines

OLD, NEW = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
DICT_SCHEMA = "path string, modified timestamp, line_no int, line string"


def dictionary(spark):
    rows = [
        ("/d/a.dat", OLD, 1, "US\tOld"),
        ("/d/a.dat", OLD, 2, "FR\tFrance\textra\t4"),
        ("/d/a.dat", OLD, 3, "# comment"),
        ("/d/a.dat", OLD, 4, ""),
        ("/d/a.dat", OLD, 5, "EM\t"),
        ("/d/a.dat", OLD, 6, "\tNoCode"),
        ("/d/a.dat", OLD, 7, "ES\tEspaña "),
        ("/d/b.conf", NEW, 1, "US New"),
        ("/d/b.conf", NEW, 2, "DE Deutschland "),
        ("/d/b.conf", NEW, 3, "BARE"),
        ("/d/c.txt", NEW, 1, "IT\tItalia"),
    ]
    return dictionary_from_lines(spark.createDataFrame(rows, DICT_SCHEMA))


def test_dictionary_rules(spark):
    got = {r.code: r.name for r in dictionary(spark).collect()}
    # a trailing space stays in a tab-separated name; in a space-separated file it
    # is a separator, so the name ends before it
    assert got == {"US": "New", "FR": "France", "EM": "", "ES": "España ", "DE": "Deutschland"}


def test_empty_name_is_a_batch_miss_and_a_stream_hit(spark):
    facts = spark.createDataFrame([("US",), ("EM",), ("ZZ",), (None,)], "country string")
    joined = lookup_left(facts, dictionary(spark), "country", "code", ["name"])
    assert joined.count() == 4
    batch = match_totals(joined, name_found(F.col("name"))).collect()[0]
    stream = match_totals(joined, name_found(F.col("name"), empty_is_miss=False)).collect()[0]
    assert (batch.hits, batch.misses) == (1, 3)
    assert (stream.hits, stream.misses) == (2, 2)


def test_null_counts_as_a_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "aid string")
    assert count_groups(df, ["aid"]).collect()[0].n == 2


def test_device_counts_once_in_its_latest_country(spark):
    df = spark.createDataFrame(
        [("d1", 1, "US"), ("d1", 2, "CN"), ("d2", 5, None), ("d2", 5, "FR"), (None, 3, "CN")],
        "aid string, uptime bigint, country string")
    latest = last_by_key(df, ["aid"], "country", [F.col("uptime"), F.col("country")], "country")
    got = {r.country: r.n for r in group_count(latest, ["country"]).collect()}
    assert got == {"CN": 2, "FR": 1}


def test_dictionary_files_newest_file_and_last_line_win(spark, tmp_path):
    import os
    import time

    from tidewater.sources.dictionary import load_dictionary

    old, new = tmp_path / "old.dat", tmp_path / "new.conf"
    old.write_text("US\tOld\nUS\tOlder\nFR\tFrance\n")
    new.write_text("US New\n\nbare\n")
    now = time.time()
    os.utime(old, (now - 100, now - 100))
    os.utime(new, (now, now))
    got = {r.code: r.name for r in load_dictionary(spark, [str(old), str(new)]).collect()}
    assert got == {"US": "New", "FR": "France"}
    os.utime(new, (now - 200, now - 200))
    got = {r.code: r.name for r in load_dictionary(spark, [str(old), str(new)]).collect()}
    assert got == {"US": "Older", "FR": "France"}


def _order(p):
    """(time, value) order with null values lowest."""
    return (p[0], (p[1] is not None, p[1] or ""))


def _extremes_model(rows):
    out = {}
    for key, t, v in rows:
        lo, hi = out.get(key, ((t, v), (t, v)))
        out[key] = (min(lo, (t, v), key=_order), max(hi, (t, v), key=_order))
    return {k: (lo[1], lo[0], hi[1], hi[0]) for k, (lo, hi) in out.items()}


def test_time_extremes_packed_and_fallback(spark):
    import random

    from tidewater.operators.aggregates import time_extremes

    rng = random.Random(5)
    rows = [(rng.choice(["d1", "d2", "d3", None]), rng.randint(0, 6), rng.choice(["US", "CN", "", None, "us"]))
            for _ in range(300)]
    for offset in (1_700_000_000_000, -3):  # the negative time forces the sort-based path
        shifted = [(k, t + offset, v) for k, t, v in rows]
        df = spark.createDataFrame(shifted, "aid string, uptime bigint, country string")
        got = {r.aid: (r.first_country, r.first_uptime, r.last_country, r.last_uptime)
               for r in time_extremes(df, ["aid"], "uptime", "country").collect()}
        assert got == _extremes_model(shifted)


def test_time_extremes_null_times_use_the_sort_based_path(spark):
    from tidewater.operators.aggregates import time_extremes

    df = spark.createDataFrame([("d", None, "US"), ("d", 5, "CN"), ("e", None, "FR")],
                               "aid string, uptime bigint, country string")
    got = {r.aid: (r.first_country, r.first_uptime, r.last_country, r.last_uptime)
           for r in time_extremes(df, ["aid"], "uptime", "country").collect()}
    assert got == {"d": ("US", None, "CN", 5), "e": ("FR", None, "FR", None)}
