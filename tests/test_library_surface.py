"""Smaller library entry points on rows built here (all made up for the tests)."""

import json

from pyspark.sql import functions as F


def test_registered_long_mean_in_sql(spark):
    from tidewater.operators.user_aggregates import register_long_mean

    register_long_mean(spark, "long_mean_test")
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", 2**62), ("c", 2**62)], "k string, v bigint")
    df.createOrReplaceTempView("long_mean_rows")
    got = {r.k: r.m for r in spark.sql("SELECT k, long_mean_test(v) AS m FROM long_mean_rows GROUP BY k").collect()}
    assert got == {"a": 1.5, "b": None, "c": float(2**62)}


def test_topic_options():
    from tidewater.sources.topics import assign_options, starting_offsets_json, subscribe_options

    assert subscribe_options("h:1", ["a", "b"]) == {
        "kafka.bootstrap.servers": "h:1", "subscribe": "a,b", "startingOffsets": "earliest"}
    opts = assign_options("h:1", "t", [5, 0, 3])
    assert json.loads(opts["assign"]) == {"t": [0, 3, 5]}
    assert json.loads(starting_offsets_json([("t", 0, 10), ("t", 2, 7), ("u", 1, 0)])) == {
        "t": {"0": 10, "2": 7}, "u": {"1": 0}}


def test_json_lines_reader_keeps_bad_lines(spark, tmp_path):
    from tidewater.sources.files import read_json_lines

    path = tmp_path / "users.json"
    path.write_text('{"name": "A", "age": 3}\n{bad\n{"name": "B"}\n')
    rows = read_json_lines(spark, str(path), "name string, age bigint").collect()
    assert [tuple(r) for r in rows] == [("A", 3), (None, None), ("B", None)]


def test_first_and_last_by_key(spark):
    from tidewater.operators.aggregates import first_by_key, last_by_key

    df = spark.createDataFrame([("d", 2, "CN"), ("d", 1, "US"), ("e", 1, None)], "aid string, seq int, c string")
    first = {r.aid: r.c for r in first_by_key(df, ["aid"], "c", [F.col("seq")], "c").collect()}
    last = {r.aid: r.c for r in last_by_key(df, ["aid"], "c", [F.col("seq")], "c").collect()}
    assert first == {"d": "US", "e": None} and last == {"d": "CN", "e": None}


def test_sample_with_replacement_draws_from_input(spark):
    from tidewater.operators.sampling import sample_rows

    df = spark.range(0, 1000)
    got = [r.id for r in sample_rows(df, 0.5, 3, with_replacement=True).collect()]
    assert got and all(0 <= v < 1000 for v in got)


def test_text_orc_and_literal_sources(spark, tmp_path):
    from tidewater.functions.text import is_not_empty
    from tidewater.sources.files import read_orc, read_text, write_orc
    from tidewater.sources.values import from_values

    (tmp_path / "a.txt").write_text("x y\n\n z\n")
    assert [r.line for r in read_text(spark, str(tmp_path / "a.txt")).collect()] == ["x y", "", " z"]
    df = from_values(spark, [(1, "a"), (2, " ")], "id int, s string", slices=2)
    assert df.rdd.getNumPartitions() == 2
    write_orc(df, str(tmp_path / "orc"))
    back = read_orc(spark, str(tmp_path / "orc"))
    assert sorted((r.id, r.ok) for r in back.select("id", is_not_empty("s").alias("ok")).collect()) == [
        (1, True), (2, False)]
