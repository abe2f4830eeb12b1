"""User-record jobs checked against a plain-Python reading of the same lines."""

import json
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, norm, spark_rows
from tidewater.plans import people as p


def _strict(line):
    try:
        return True, json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


def _int64(v, bits=64):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def _blank(line):
    return all(ord(ch) <= 0x20 for ch in line)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def lines(folder):
    return pd.read_parquet(os.path.join(folder, "people_json.parquet"))


def _rows(values):
    return Counter(tuple(norm(x) for x in r) for r in values)


def test_json_parse(spark, folder, lines):
    want = []
    for r in lines.itertuples():
        ok, v = _strict(r.line)
        obj = v if isinstance(v, dict) else None
        age = json.dumps(obj["age"], ensure_ascii=False, separators=(",", ":")) if obj and "age" in obj else None
        want.append((r.path, r.line_no, ok, sorted(obj) if obj is not None else None, age))
    assert_same_rows(spark_rows(p.json_parse(spark, folder)), _rows(want))


def test_json_scan(spark, folder, lines):
    want = []
    for r in lines.itertuples():
        if _blank(r.line):
            continue
        ok, v = _strict(r.line)
        obj = v if isinstance(v, dict) else None
        name = obj.get("name") if obj else None
        want.append((r.path, r.line_no, name if isinstance(name, str) else None,
                     _int64(obj.get("age")) if obj else None, obj is None))
    assert_same_rows(spark_rows(p.json_scan(spark, folder)), _rows(want))


def test_typed_users(spark, folder, lines):
    want = []
    for r in lines.itertuples():
        ok, v = _strict(r.line)
        if not isinstance(v, dict):
            continue
        name = v.get("name")
        want.append((r.path, r.line_no, name if isinstance(name, str) else None, _int64(v.get("age"), 32)))
    assert_same_rows(spark_rows(p.typed_users(spark, folder)), _rows(want))


def test_upper_tags(spark, folder, lines):
    want = []
    for r in lines.itertuples():
        ok, v = _strict(r.line)
        if isinstance(v, dict) and isinstance(v.get("tags"), list):
            for i, t in enumerate(v["tags"]):
                if isinstance(t, str):
                    want.append((r.path, r.line_no, i, "".join(c.upper() if len(c.upper()) == 1 else c for c in t)))
    assert_same_rows(spark_rows(p.upper_tags(spark, folder)), _rows(want))


def test_name_count_lines(spark, folder, lines):
    names = Counter()
    for r in lines.itertuples():
        if _blank(r.line):
            continue
        ok, v = _strict(r.line)
        name = v.get("name") if isinstance(v, dict) else None
        names[name if isinstance(name, str) else None] += 1
    want = [(f"[{'null' if k is None else k},{n}]",) for k, n in names.items()]
    assert_same_rows(spark_rows(p.name_count_lines(spark, folder)), _rows(want))


def test_mean_age_by_city(spark, folder, lines):
    sums, counts, cities = Counter(), Counter(), set()
    for r in lines.itertuples():
        ok, v = _strict(r.line)
        if not isinstance(v, dict):
            continue
        city = v.get("city") if isinstance(v.get("city"), str) else None
        cities.add(city)
        age = _int64(v.get("age"))
        if age is not None:
            sums[city] += age
            counts[city] += 1
    want = [(c, float(Decimal(sums[c]) / counts[c]) if counts[c] else None) for c in cities]
    assert_same_rows(spark_rows(p.mean_age_by_city(spark, folder)), _rows(want))


def test_mean_age_mergeable(spark, folder, lines):
    ages = []
    for r in lines.itertuples():
        ok, v = _strict(r.line)
        if isinstance(v, dict) and _int64(v.get("age")) is not None:
            ages.append(v["age"])
    got = p.mean_age_mergeable(spark, folder).collect()[0]
    assert int(got["total"]) == sum(ages) and got["n"] == len(ages)
    assert got["avg_age"] == pytest.approx(sum(ages) / len(ages))
    # the same result whatever the split
    again = p.mean_age_mergeable(spark, folder)
    assert again.collect()[0] == got


def test_lines_like_count(spark, folder, lines):
    want = int(lines.line.str.contains("zhao", regex=False).sum())
    assert p.lines_like_count(spark, folder).collect()[0]["n"] == want


def test_strict_validity_rejects_trailing_text(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.json_fields import json_fields

    # deliberately broken JSON lines, made up for the test
    df = spark.createDataFrame([('{"a": 1} x',), (' {"a": 1}\t',), ("NaN",), ("[1]",), ("",)], "line string")
    got = [r[0] for r in df.select(json_fields(F.col("line"))["valid"]).collect()]
    assert got == [False, True, False, True, False]


def test_simple_upper_is_one_to_one(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.json_fields import simple_upper

    # U+1FB3 maps to U+1FBC in the simple mapping (its full mapping is two letters)
    df = spark.createDataFrame([("abcß",), ("\u1fb3x",), ("\u01c5",), ("\U0001F600a",), ("\ufb01",), ("",)], "s string")
    got = [r[0] for r in df.select(simple_upper(F.col("s"))).collect()]
    assert got == ["ABCß", "\u1fbcX", "\u01c4", "\U0001F600A", "\ufb01", ""]


def test_odd_lines_keep_their_rows(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.json_fields import json_fields

    # lines made up for the test: numbers as written, text after the value, deep nesting
    lines = {'{"a": 1.0, "t": ["x", 1, null, ["y"]]}': (True, "1.0", ["x", None, None, None]), '{"a": 12345678901234567890123}': (True, "12345678901234567890123", None),
             '{"a": "é\\n\\"", "t": []}': (True, '"é\\n\\""', []), '{"a": null, "t": {}}': (True, "null", None), '{"a": {"b": [1, true]}}': (True, '{"b":[1,true]}', None),
             "1] [2": (False, None, None), "1} {": (False, None, None), "1, 2": (False, None, None), '1, "v": 2': (False, None, None), '{"a": NaN}': (False, None, None),
             "{'a': 1}": (False, None, None), '"text"': (True, None, None), '{"a": ' + "[" * 1200 + "]" * 1200 + "}": (False, None, None)}
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    j = json_fields(F.col("line"), texts=["a"], string_lists=["t"])
    rows = table.select("line", j.alias("j")).select("line", "j.valid", "j.a__json", "j.t").collect()
    assert {r.line: tuple(r[1:]) for r in rows} == lines
