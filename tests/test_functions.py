"""Column helpers against Python's own behaviour."""

import datetime as dt
import json
import math
import re

from pyspark.sql import functions as F
from spotgrid.functions.jsonv import canonical_text, parse, python_text
from spotgrid.functions.numbers import parse_float, python_float_text
from spotgrid.functions.text import clean_area, strip_space
from spotgrid.functions.time import parse_hour_text, utc_date, utc_hour, window_start

FLOATS = [60000.0, 1e16, 1e-5, 0.0001234, 12345678.9, 1e7, 123.456, -1.5e20, 0.1, 1e22,
          1.2345678901234567e-4, 9999999999999998.0, -0.0, 2.5e-4, 1e100, 1.7976931348623157e308,
          float("nan"), float("inf"), float("-inf")]


def test_python_float_text(spark):
    df = spark.createDataFrame([(v,) for v in FLOATS], "x double")
    got = [r[0] for r in df.select(python_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in FLOATS]


TEXTS = [" 12.5 ", "1_000", "1d", "-nan", "+inf", "Infinity", "-infinity", "1e5", ".5", "5.", "1__0",
         "0x10", "\t7\n", " 7　", "", "n/a", "1e400", "-0", "_1", "1_", "١٢"]


def test_parse_float_follows_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(parse_float(F.col("t"))).collect()]
    for text, value in zip(TEXTS, got):
        try:
            expected = float(text)
        except ValueError:
            expected = None
        if text == "١٢":  # non-ASCII digits are not read
            expected = None
        if expected is None or value is None:
            assert value == expected, text
        elif math.isnan(expected):
            assert math.isnan(value), text
        else:
            assert value == expected, text


def test_strip_and_clean_area(spark):
    texts = ["\t dk2\n", "  ", " se3 ", "\x1cno1\x1f", "​DE", "de"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_space(F.col("t")), clean_area(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(t.strip(), t.strip().upper()) for t in texts]


def test_hour_parsing_and_utc_helpers(spark):
    texts = ["2024-01-01T05:00:00", "2024-01-01 05:00:00", "2024-02-30T00:00:00", "junk", "2024-01-01T05:00",
             "2024-01-01  05:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_hour_text(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 5), None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 59),)], "ts timestamp")
    row = ts.select(utc_date(F.col("ts")), utc_hour(F.col("ts")), window_start("2024-04-30", 2)).first()
    assert tuple(row) == (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 2, 29))


def test_equal_json_values_have_one_text(spark):
    texts = [
        '{"b": [1e2, 0.10], "a": "1e2 \\" 7.0"}', '{"a":"1e2 \\" 7.0","b":[100,1e-1]}', '{"a": "1e2 \\" 7.0", "b": [100.0, 0.1]}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r[0] for r in df.select(canonical_text(parse(F.col("t")))).collect()}
    assert found == {'{"a":"1e2 \\" 7.0","b":[100,0.1]}'}
    large = spark.createDataFrame([("9007199254740993",), ("9007199254740992",), ("-0.0",), ("1e20",)], "t string")
    assert [r[0] for r in large.select(canonical_text(parse(F.col("t")))).collect()] == [
        "9007199254740993", "9007199254740992", "0", "100000000000000000000"]


def test_nested_values_print_as_in_python(spark):
    values = [["DK1"], {"a": None, "b": [True, 7.5, 3]}, ["it's", 'say "x"', "a:b,null"], [], {}]
    df = spark.createDataFrame([(i, json.dumps(v)) for i, v in enumerate(values)], "i int, t string")
    found = [r[0] for r in df.orderBy("i").select(python_text(parse(F.col("t")))).collect()]
    assert found == [str(v) for v in values]
