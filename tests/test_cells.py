import os
import struct
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows, norm, spark_rows
from tidewater.operators import cells as ops
from tidewater.plans import cells as c

SQL_PAIRS = [
    (c.install_cells, c.INSTALL_CELLS_SQL),
    (c.upsert_cell_log, c.UPSERT_CELL_LOG_SQL),
    (c.dump_cells, c.DUMP_CELLS_SQL),
    (c.range_scan_cells, c.RANGE_SCAN_CELLS_SQL),
    (c.sorted_row_keys, c.SORTED_ROW_KEYS_SQL),
    (c.bulk_load_package_country, c.BULK_LOAD_PACKAGE_COUNTRY_SQL),
]
IDS = [j.__name__ for j, _ in SQL_PAIRS]


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_at_scale(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql))


def _current(writes: pd.DataFrame) -> dict:
    best = {}
    for r in writes.itertuples():
        k = (bytes(r.rowkey), r.family, r.qualifier)
        cand = (r.version, bytes(r.value))
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def test_scan_info_cells_decodes_by_width(spark, odd):
    writes = pd.read_parquet(os.path.join(odd, "cell_writes.parquet"))
    rows = {}
    for (key, fam, qual), (_, val) in _current(writes).items():
        if fam != "info" or qual not in c.INFO_COLUMNS:
            continue
        row = rows.setdefault(key, {"name": None, "count": None, "country": None, "age": None})
        if qual in ("name", "country"):
            try:
                row[qual] = val.decode("utf-8")
            except UnicodeDecodeError:
                row[qual] = None
        elif qual == "count":
            row[qual] = struct.unpack(">q", val)[0] if len(val) == 8 else None
        else:
            row[qual] = struct.unpack(">i", val)[0] if len(val) == 4 else None
    want = Counter(tuple(norm(x) for x in (k, r["name"], r["count"], r["country"], r["age"])) for k, r in rows.items())
    assert_same_rows(spark_rows(c.scan_info_cells(spark, odd)), want)


def test_upsert_is_idempotent_and_order_free(spark, odd):
    writes = c.cell_writes(spark, odd)
    once = spark_rows(ops.current_cells(writes))
    twice = spark_rows(ops.current_cells(writes.unionByName(writes).orderBy(F.rand(3))))
    assert once == twice
    upserted = spark_rows(ops.upsert_cells(ops.current_cells(writes), writes))
    assert upserted == once


def test_package_count_cells_laws(spark, odd):
    installs = pd.read_parquet(os.path.join(odd, "install_status.parquet"))
    out = c.package_count_cells(spark, odd, write_time_ms=1)
    got = {bytes(r.rowkey): struct.unpack(">q", bytes(r.value))[0] for r in out.collect()}
    want = {("spark_tab_par_" + k).encode(): v for k, v in installs.pkgname.value_counts().items()}
    assert got == want
    assert sum(got.values()) == len(installs)
    rerun = c.package_count_cells(spark, odd, target=out, write_time_ms=1)
    assert spark_rows(rerun) == spark_rows(out)


def test_range_bounds_are_half_open(spark):
    cells = spark.createDataFrame(
        [(b"spark_B", "info", "q", b"1", 1), (b"spark_C", "info", "q", b"2", 1),
         (b"spark_Batch_1", "info", "q", b"3", 1), (b"spark_", "info", "q", b"4", 1),
         (b"\xffspark_B", "info", "q", b"5", 1), (b"spark_Bx", "meta", "q", b"6", 1)],
        "rowkey binary, family string, qualifier string, value binary, version bigint")
    got = sorted(bytes(r.rowkey) for r in ops.range_scan(cells, "info", b"spark_B", b"spark_C").collect())
    assert got == [b"spark_B", b"spark_Batch_1"]


def test_range_filter_reaches_the_scan(spark, odd):
    plan = c.range_scan_cells(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "rowkey" in plan.split("PushedFilters")[1][:400]
