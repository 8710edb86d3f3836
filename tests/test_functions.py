"""Column expressions: event times, JSON validity, keys, ratios."""

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from playpulse.functions.json import number_field, parse_complete
from playpulse.functions.keys import composite_key, hour_key, surrogate_key
from playpulse.functions.ratio import count_ratio
from playpulse.functions.text import strip_ws
from playpulse.functions.time import minutes_between, parse_event_time

UTC = dt.timezone.utc


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_event_time_forms(spark):
    cases = {
        "2024-01-01T10:00:00+10:00": dt.datetime(2024, 1, 1, 0, 0),
        "2024-01-01 10:00:00": dt.datetime(2024, 1, 1, 10, 0),
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10, 0),
        "2024-01-01T10:00:00.123Z": dt.datetime(2024, 1, 1, 10, 0, 0, 123000),
        "2024-01-02 23:44:41.000123": dt.datetime(2024, 1, 2, 23, 44, 41, 123),
        "2024-01-01T10:00:00+00:00": dt.datetime(2024, 1, 1, 10, 0),
        "2024-03-05": dt.datetime(2024, 3, 5),
        "junk": None, "10:00:00": None, "00:00": None, "": None, "NaN": None,
        "yesterday": None, "2024-02-30T10:00:00Z": None, "2024": None, None: None,
    }
    rows = one_col(spark, list(cases)).select("x", parse_event_time(F.col("x")).alias("t")).collect()
    got = {r.x: r.t for r in rows}
    assert got == cases


def test_complete_json_only(spark):
    # Made-up messages, several deliberately malformed.
    cases = {
        '{"a":1}': True, '[{"a":1}]': True, "null": True, '"s"': True, "3": True,
        '{"a":1} x': False, '{"a":1}}': False, '{"a":1}] x': False, '{"a":1},{"b":2}': False,
        '{"a": NaN}': False, "": False, "{bad": False, '{"a":1,"a":2}': True,
        '{"q":"a]b"}': True,
    }
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = one_col(spark, list(cases)).select("x", parse_complete(F.col("x")).isNotNull().alias("ok")).collect()
    assert {r.x: r.ok for r in rows} == cases


def test_strip_any_white_space(spark):
    # Made-up padding of several kinds of white space around a value.
    padded = "　\t a b  \n "
    r = one_col(spark, [padded, None]).select(strip_ws(F.col("x")).alias("s")).collect()
    assert [x.s for x in r] == ["a b", None]


def test_keys(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 10, 30, tzinfo=UTC), "u_1", None)], "t timestamp, a string, b string"
    )
    r = df.select(hour_key(F.col("t")).alias("h"), surrogate_key(F.col("a")).alias("k"),
                  surrogate_key(F.col("b")).alias("n"), composite_key(F.col("a"), F.col("b")).alias("c")).first()
    assert r.h == "e01e3c8bb1e64350cba716ea4b89f81d"
    assert r.k == hashlib.md5(b"u_1").hexdigest()
    assert r.n is None and r.c is None


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 59, tzinfo=UTC), dt.datetime(2024, 1, 1, 10, 1, 0, tzinfo=UTC)),
         (dt.datetime(2024, 1, 1, 10, 5, 0, tzinfo=UTC), dt.datetime(2024, 1, 1, 10, 1, 30, tzinfo=UTC))],
        "a timestamp, b timestamp")
    assert [r.m for r in df.select(minutes_between(F.col("a"), F.col("b")).alias("m")).collect()] == [1, -4]


@pytest.mark.parametrize("places,scale", [(4, 1), (2, 100)])
def test_count_ratio_rounds_half_up(spark, places, scale):
    pairs = [(n, d) for d in range(1, 60) for n in range(0, d + 1)] + [(57, 800), (1, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", count_ratio(F.col("n"), F.col("d"), places, scale).alias("r")).collect()
    q = Decimal(1).scaleb(-places)
    for r in got:
        if r.d == 0:
            assert r.r is None
        else:
            want = float((Decimal(scale * r.n) / Decimal(r.d)).quantize(q, rounding=ROUND_HALF_UP))
            assert r.r == want, (r.n, r.d)
    assert [r.r for r in got if (r.n, r.d) == (57, 800)] == [round(0.07125 + 1e-12, 4) if scale == 1 else 7.13]


def test_whole_numbers_from_odd_numbers(spark):
    cases = {"1e20": None, "0.49999999999": 0, "0.5": 1, "-2.5": -3, "1e3": 1000, '"3600"': 3600, '"x"': None, "true": None}
    df = one_col(spark, list(cases)).select("x", number_field(F.try_parse_json("x"), "$").alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases
