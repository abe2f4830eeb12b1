"""Property checks with generated inputs: each example is evaluated in one Spark job."""

import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidewater.functions.codec import bytes_int, bytes_long, int_bytes, long_bytes
from tidewater.functions.text import normalize_null, split_words
from tidewater.operators.cells import current_cells

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split_space(s):
    """Model of String.split(" "): drop trailing empty strings; "" gives [""]."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" ab\tß", max_size=8)), min_size=1, max_size=60))
def test_split_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.w for r in df.select("i", split_words("s").alias("w")).collect()}
    assert all(got[i] == java_split_space(t) for i, t in enumerate(texts))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\x00nulNULx", max_size=6)), min_size=1, max_size=60))
def test_null_rule_matches_model(spark, texts):
    def ref(t):
        if t is None or all(ord(c) <= 0x20 for c in t) or t.lower() == "null":
            return None
        return t

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.n for r in df.select("i", normalize_null("s").alias("n")).collect()}
    assert all(got[i] == ref(t) for i, t in enumerate(texts))


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=60),
       st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=60))
def test_integer_codecs_round_trip(spark, longs, ints):
    df = spark.createDataFrame([(v,) for v in longs], "v bigint")
    for r in df.select("v", long_bytes("v").alias("b")).select("v", "b", bytes_long("b").alias("back")).collect():
        assert bytes(r.b) == struct.pack(">q", r.v) and r.back == r.v
    di = spark.createDataFrame([(v,) for v in ints], "v int")
    for r in di.select("v", int_bytes("v").alias("b")).select("v", "b", bytes_int("b").alias("back")).collect():
        assert bytes(r.b) == struct.pack(">i", r.v) and r.back == r.v


cells = st.tuples(
    st.sampled_from([b"a", b"b", b"\xff", b"\x01k"]), st.sampled_from(["info", "meta"]),
    st.sampled_from(["name", "count"]), st.binary(max_size=3), st.integers(min_value=0, max_value=4),
)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_cell_resolution_ignores_order_and_partitioning(spark, writes, parts):
    schema = "rowkey binary, family string, qualifier string, value binary, version bigint"
    df = spark.createDataFrame([(bytearray(k), f, q, bytearray(v), n) for k, f, q, v, n in writes], schema)
    want = {}
    for k, f, q, v, n in writes:
        if (k, f, q) not in want or (n, v) > want[(k, f, q)]:
            want[(k, f, q)] = (n, v)
    got = {(bytes(r.rowkey), r.family, r.qualifier): (r.version, bytes(r.value))
           for r in current_cells(df.repartition(parts).orderBy(F.rand(parts))).collect()}
    assert got == want
    twice = current_cells(df.unionByName(df))
    assert spark_rows(twice) == spark_rows(current_cells(df))
