"""Sources, sinks and catalog round trips on small rows built here and on the odd tables."""

import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_connection, duck_rows, spark_rows
from tidewater.plans import installs as p
from tidewater.sources import catalog, files, jdbc


def test_catalog_create_load_appends_each_run(spark, odd):
    got = p.catalog_create_load(spark, odd, database="apps_test", table="installs_twice")
    assert_same_rows(spark_rows(got), duck_rows(duck_connection(odd), p.CATALOG_CREATE_LOAD_SQL))
    cols = {r.col_name: r.comment for r in catalog.table_columns(spark, "apps_test", "installs_twice").collect()}
    assert cols["aid"] == "device id" and cols["uptime"].startswith("record time")


def test_declared_schema_by_position(spark):
    df = spark.createDataFrame([("a", "7", "x")], "_col0 string, _col1 string, _col2 string")
    out = files.read_declared(df, "name string, n int, flag int")
    assert out.columns == ["name", "n", "flag"]
    assert out.collect()[0] == ("a", 7, None)


def test_text_sink_replaces_and_row_lines(spark, tmp_path):
    path = str(tmp_path / "text")
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    files.write_text(rows.select(files.bracketed_line("k", "n").alias("line")), path)
    files.write_text(rows.select(files.bracketed_line("k", "n").alias("line")), path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["[a,1]", "[null,2]"]


def test_orc_and_json_round_trip(spark, odd, tmp_path):
    g = spark.read.parquet(os.path.join(odd, "goods.parquet"))
    files.write_orc(g, str(tmp_path / "orc"), compression="snappy")
    files.write_json(g, str(tmp_path / "json"))
    back_orc = spark.read.orc(str(tmp_path / "orc"))
    back_json = spark.read.schema(g.schema).json(str(tmp_path / "json"))
    assert spark_rows(back_orc) == spark_rows(g) == spark_rows(back_json)


def test_empty_orc_keeps_schema(spark, tmp_path):
    empty = spark.createDataFrame([], "countryCode string, countryName string")
    files.write_orc(empty, str(tmp_path / "empty"))
    assert spark.read.orc(str(tmp_path / "empty")).columns == ["countryCode", "countryName"]


def test_jdbc_range_options_cover_inclusive_upper_bound():
    opts = jdbc.range_options("id", 10, 99, 4)
    assert opts == {"partitionColumn": "id", "lowerBound": "10", "upperBound": "100", "numPartitions": "4"}


def test_sql_view_with_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    out = catalog.run_sql(spark, "SELECT v FROM (SELECT * FROM t WHERE id >= :lo) d WHERE id < :hi",
                          {"t": df}, args={"lo": 2, "hi": 3})
    assert [r.v for r in out.collect()] == ["b"]


def test_rare_groups_outputs(spark, odd):
    duck = duck_connection(odd)
    rare = dict(duck.execute(
        "SELECT country, count(*) FROM install_status GROUP BY country HAVING count(*) < 3").fetchall())
    text = [r.line for r in p.rare_groups_text(spark, odd).collect()]
    assert len(text) == min(2, len(rare))
    for line in text:
        if line is None:
            assert None in rare
        else:
            country, n = line.rsplit("\t", 1)
            assert rare[country] == int(n)
    export = p.rare_groups_export(spark, odd)
    rows = export.collect()
    assert len(rows) == min(10, len(rare)) and len({r.country for r in rows}) == len(rows)
    assert all(rare[r.country] == r.nums for r in rows)


def test_enrich_installs_totals_add_up(spark, odd):
    out = p.enrich_installs(spark, odd, out=None)
    n = spark.read.parquet(os.path.join(odd, "install_status.parquet")).count()
    metrics = p.enrich_metrics(spark, odd).collect()[0]
    assert out.count() == metrics.hits and metrics.hits + metrics.misses == n
    assert out.filter(F.col("countryName") == "").count() == 0
