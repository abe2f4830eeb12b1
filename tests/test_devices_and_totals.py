"""Jobs over devices, running totals and stored offsets, against SQL and their own laws."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tidewater.operators.activity import ActivityLog
from tidewater.operators.aggregates import frequent_values
from tidewater.plans import devices, goods, seeds, streams, topics

SQL_PAIRS = [
    (devices.clean_installs, devices.CLEAN_INSTALLS_SQL),
    (devices.device_profiles, devices.DEVICE_PROFILES_SQL),
    (devices.device_retention, devices.DEVICE_RETENTION_SQL),
    (devices.packages_installed_together, devices.PACKAGES_INSTALLED_TOGETHER_SQL),
    (devices.catalog_category_report, devices.CATALOG_CATEGORY_REPORT_SQL),
    (devices.active_devices, devices.ACTIVE_DEVICES_SQL),
    (devices.country_moves, devices.COUNTRY_MOVES_SQL),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    (streams.stream_country_totals, streams.STREAM_COUNTRY_TOTALS_SQL),
    (streams.stream_from_offsets, streams.STREAM_FROM_OFFSETS_SQL),
]
IDS = [job.__name__ for job, _ in SQL_PAIRS]


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_at_scale(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql))


def test_every_distinct_record_is_clean_or_set_aside(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    for _ in range(2):  # the second run replaces the first
        clean = devices.clean_installs(spark, odd, out).count()
    rejected = spark.read.parquet(out).where("not clean").count()
    assert clean + rejected == spark.read.parquet(f"{odd}/install_status.parquet").distinct().count()


def test_large_package_sets_give_the_same_pairs(spark, odd, duck_odd, monkeypatch):
    monkeypatch.setattr(devices, "PAIRED_AT_ONCE", 2)
    got = spark_rows(devices.packages_installed_together(spark, odd))
    assert_same_rows(got, duck_rows(duck_odd, devices.PACKAGES_INSTALLED_TOGETHER_SQL))


def test_moves_of_devices_with_many_and_few_rows(spark, tmp_path):
    day, rnd = 86_400_000, random.Random(3)
    rows = [("busy", rnd.randrange(9 * day), rnd.choice("ABC")) for _ in range(1500)]
    rows += [(f"device {i % 2500}", rnd.choice([None, rnd.randrange(9 * day)]), rnd.choice(["A", "B", " ", "null", None])) for i in range(6000)]
    rows += rows[::7] + [("busy", None, "C"), (None, 5, "A"), (None, 6, "B")]
    table = spark.createDataFrame(rows, "aid string, uptime long, country string")
    table.write.parquet(str(tmp_path / "install_status.parquet"))
    assert "busy" in {r.aid for r in frequent_values(table, "aid").collect()}
    seen = defaultdict(set)
    for aid, uptime, country in rows:
        if aid is not None and country in {"A", "B", "C"}:
            seen[aid].add((-1 if uptime is None else uptime, country))
    moves = Counter((aid, a, b) for aid, steps in seen.items() for (_, a), (t, b) in pairwise(sorted(steps)) if a != b and t >= 0)
    want = {(a, b): (sum(n for (_, *p), n in moves.items() if p == [a, b]), sum(p == [a, b] for _, *p in moves)) for _, a, b in moves}
    assert {(r[0], r[1]): (r[2], r[3]) for r in devices.country_moves(spark, str(tmp_path)).collect()} == want


def test_profiles_of_odd_devices_and_row_keys(spark, tmp_path):
    installs = [("é", "p", 1), ("é", None, 3), ("é", "p", 2), ("", "q", 1), ("none", "q", 1), (None, "q", 9)]
    cells = [(b"user_" + key, "info", "name", key + b"!", 1) for key in ("é".encode(), b"", b"\xff", b"other")] + [(b"user", "info", "name", b"?", 1)]
    spark.createDataFrame(installs, "aid string, pkgname string, uptime long").write.parquet(str(tmp_path / "install_status.parquet"))
    spark.createDataFrame([(bytearray(k), f, q, bytearray(v), n) for k, f, q, v, n in cells], "rowkey binary, family string, qualifier string, value binary, version long").write.parquet(str(tmp_path / "cell_writes.parquet"))
    got = {tuple(r) for r in devices.device_profiles(spark, str(tmp_path)).collect()}
    assert got == {("é", 3, 1, 3, "é!", None, None), ("", 1, 1, 1, "!", None, None), ("none", 1, 1, 1, None, None, None)}


def test_frequent_values_are_few_and_complete(spark):
    rows = spark.range(20_000).selectExpr("CASE WHEN id % 5 = 0 THEN 'often' WHEN id % 7 > 0 THEN CAST(id AS STRING) END AS v").repartition(6)
    found = [r.v for r in frequent_values(rows, "v", 0.01).collect()]
    assert "often" in found and None not in found and len(found) == len(set(found)) <= 100
    assert frequent_values(rows.limit(0), "v").count() == 0


def test_partitions_have_one_setup_and_no_gaps(spark, sf001):
    places = defaultdict(list)
    for row in goods.doubled_prices(spark, sf001).collect():
        places[row.setup_id].append(row.seq)
    assert 0 < len(places) <= 4
    assert all(sorted(seq) == list(range(1, len(seq) + 1)) for seq in places.values())


def test_redrawn_rows_do_not_depend_on_partitions(spark, sf001):
    from tidewater.operators.sampling import stable_redraw

    table = spark.range(20_000)
    drawn = spark_rows(stable_redraw(table, 1, 4))
    assert drawn == spark_rows(stable_redraw(table.repartition(7), 1, 4))
    assert abs(sum(drawn.values()) - 20_000) < 1_000 and abs(1 - len(drawn) / 20_000 - 0.368) < 0.03
    assert seeds.redrawn_seeds(spark, sf001).exceptAll(seeds.redrawn_seeds(spark, sf001)).isEmpty()


def test_late_and_repeated_deliveries(spark, tmp_path):
    log = ActivityLog(spark, str(tmp_path))
    day = lambda n: dt.date(2026, 3, n)
    deliveries = [[("a", day(1)), ("b", day(3)), (None, day(3)), ("a", None)], [("c", day(1)), ("b", day(3)), ("a", day(9))], []]
    for rows in [*deliveries, deliveries[1]]:
        log.add(spark.createDataFrame(rows, "member string, day date"))
    assert sorted(map(tuple, log.report().collect())) == [(day(1), 2, 2, 2), (day(3), 1, 3, 3), (day(9), 1, 2, 3)]
