"""Jobs without an exact SQL form, checked by their laws: round trips, bounds,
sub-bags and error limits."""

import json
import os
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidewater.plans import goods as g
from tidewater.plans import installs as p


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_id_name_bytes_round_trip(spark, folder):
    rows = g.id_name_bytes(spark, folder).collect()
    assert rows
    for r in rows:
        assert bytes(r.id_bytes) == struct.pack(">q", r.id)
        assert bytes(r.id_low4) == struct.pack(">q", r.id)[4:]
        assert r.id_back == r.id
        assert r.low4_back == struct.unpack(">i", bytes(r.id_low4))[0]
        if r.cname_bytes is None:
            assert r.cname_back is None
        else:
            assert bytes(r.cname_bytes).decode("utf-8") == r.cname_back


def test_codec_edges(spark):
    from tidewater.functions.codec import bytes_int, bytes_long, int_bytes, long_bytes

    df = spark.createDataFrame([(1,), (-2,), (None,), (2**31 - 1,), (-(2**31),)], "v int")
    out = df.select("v", F.hex(int_bytes("v")).alias("h"), bytes_int(int_bytes("v")).alias("b"),
                    bytes_long(long_bytes("v")).alias("l")).collect()
    got = {r.v: (r.h, r.b, r.l) for r in out}
    assert got[1] == ("00000001", 1, 1) and got[-2] == ("FFFFFFFE", -2, -2)
    assert got[None] == (None, None, None)
    wrong_width = spark.createDataFrame([(bytearray(b"\x00\x01"),)], "b binary")
    assert wrong_width.select(bytes_int("b"), bytes_long("b")).collect()[0] == (None, None)


def test_encoded_goods_decode_back(spark, folder):
    rows = g.encoded_goods(spark, folder).collect()
    src = pd.read_parquet(os.path.join(folder, "goods.parquet")).set_index("id")
    assert len(rows) == len(src)
    for r in rows:
        assert r.decoded_ok
        obj = json.loads(bytes(r.value).decode("utf-8"))
        row = src.loc[r.id]
        for c in ["goods_sn", "goods_cname", "goods_ename"]:
            assert obj.get(c) == (None if pd.isna(row[c]) else row[c])


def test_any_goods(spark, folder):
    got = spark_rows(g.any_goods(spark, folder))
    allrows = spark_rows(spark.read.parquet(os.path.join(folder, "goods.parquet")))
    assert sum(got.values()) == min(20, sum(allrows.values()))
    assert not (got - allrows)


def test_sample_is_a_stable_sub_bag(spark, folder):
    base = spark.read.parquet(os.path.join(folder, "install_status.parquet"))
    full = spark_rows(base)
    s1 = spark_rows(p.sample_installs(spark, folder))
    assert not (s1 - full)
    n = sum(full.values())
    if 0.01 * n >= 1000:
        assert abs(sum(s1.values()) - 0.01 * n) <= 0.1 * 0.01 * n
    from tidewater.operators.sampling import stable_sample

    again = spark_rows(stable_sample(base.repartition(7), 0.01, 7))
    assert again == s1
    assert spark_rows(stable_sample(base, 1.0, 7)) == full


def test_sample_fraction_at_scale(spark):
    from tidewater.operators.sampling import stable_sample

    df = spark.range(0, 400_000).withColumn("x", F.col("id") % 13)
    n = stable_sample(df, 0.01, 7).count()
    assert abs(n - 4000) <= 400


def test_approx_devices_within_five_percent(spark, folder):
    src = pd.read_parquet(os.path.join(folder, "install_status.parquet"))
    exact = src.groupby(src.country.fillna("<null>"), dropna=False).aid.nunique()
    got = {("<null>" if r.country is None else r.country): r.devices_est
           for r in p.approx_devices_per_country(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for k, v in exact.items():
        if v == 0:
            assert got[k] == 0
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_country_messages_null_rule(spark):
    from tidewater.functions.text import normalize_null

    df = spark.createDataFrame([("",), (" \t",), ("NuLL",), (" null",), (" US ",), (None,)], "c string")
    got = [r[0] for r in df.select(normalize_null("c")).collect()]
    assert got == [None, None, None, " null", " US ", None]


def test_split_rule(spark):
    from tidewater.functions.text import split_words

    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), (None,), ("x\ty",)], "s string")
    got = [r[0] for r in df.select(split_words("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty"]]


def test_integer_mean_truncates_toward_zero(spark):
    from tidewater.operators.aggregates import integer_mean

    df = spark.createDataFrame([("k", -2), ("k", -3), ("j", None)], "k string, v int")
    got = {r.k: (r.total, r.n, r.mean) for r in integer_mean(df, "k", "v").collect()}
    assert got == {"k": (-5, 2, -2), "j": (None, 0, None)}


def test_cogroup_absent_side_is_empty(spark):
    from tidewater.operators.joins import cogroup

    a = spark.createDataFrame([("x", "u1"), ("y", "u2")], "k string, url string")
    b = spark.createDataFrame([("y", 3), ("z", None), ("z", 1)], "k string, p int")
    got = {r.k: (r.urls, r.ps) for r in cogroup(a, b, "k", "url", "p", "urls", "ps").collect()}
    assert got == {"x": (["u1"], []), "y": (["u2"], [3]), "z": ([], [1])}


def test_subtract_keeps_left_repeats(spark):
    from tidewater.operators.setops import subtract_keep_repeats

    a = spark.createDataFrame([(1,), (1,), (2,), (2,)], "v int")
    b = spark.createDataFrame([(2,)], "v int")
    assert sorted(r.v for r in subtract_keep_repeats(a, b).collect()) == [1, 1]


def test_global_positions_do_not_depend_on_partitioning(spark):
    from tidewater.operators.ranking import global_positions

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    for parts in (1, 7):
        got = global_positions(df.repartition(parts), [F.asc("v")]).collect()
        assert sorted((r.v, r.pos) for r in got) == [(i, i + 1) for i in range(5000)]


def test_fold_strings_example(spark):
    from tidewater.operators.aggregates import seeded_fold_strings

    df = spark.createDataFrame([("a", "p1", 2, "y"), ("a", "p1", 1, "x"), ("a", "p2", 1, "z")],
                               "k string, b string, o int, v string")
    got = seeded_fold_strings(df, F.col("k"), F.col("b"), F.col("o"), F.col("v"), "#", ",").collect()
    assert got[0].folded == "#xy,#z"


def test_emptiness_by_kind(spark):
    from tidewater.functions.text import is_empty

    df = spark.createDataFrame(
        [(None, None, None), ("", [], {}), (" \t", ["a"], {"k": 1}), ("x", None, {"k": 2})],
        "s string, a array<string>, m map<string,int>")
    got = [tuple(r) for r in df.select(is_empty("s"), is_empty("a", "array"), is_empty("m", "map")).collect()]
    assert got == [(True, True, True), (True, True, True), (True, False, False), (False, True, False)]


def test_rare_export_copies_agree(spark, folder):
    import glob

    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "rare_export_check")
    orc = p.rare_groups_export(spark, folder, out=out)
    json_copy = spark.read.schema("country string, nums bigint").json(out + "/json")
    assert spark_rows(orc) == spark_rows(json_copy)
    assert glob.glob(out + "/orc/*.orc")


def test_python_mergeable_mean_matches_native(spark):
    from decimal import Decimal

    import pandas as pd

    from tidewater.operators.user_aggregates import exact_mean, python_mergeable

    df = spark.range(0, 20_000, 1, 7).select((F.col("id") % 5).alias("k"), (F.col("id") * 3).alias("v"))

    def partial(pdf):
        g = pdf.groupby("k")["v"]
        return pd.DataFrame({"k": g.sum().index, "s": g.sum().values.astype("int64"), "n": g.count().values})

    def merge(pdf):
        total = sum(Decimal(int(x)) for x in pdf["s"])
        n = int(pdf["n"].sum())
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "avg": [float(total) / n]})

    got = {r.k: r.avg for r in python_mergeable(df, ["k"], partial, merge, "k long, s long, n long",
                                                "k long, avg double").collect()}
    for k in range(5):
        want = exact_mean(df.where(F.col("k") == k), "v").collect()[0].avg_age
        assert got[k] == pytest.approx(want)
