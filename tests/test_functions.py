import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions.decimals import round_decimal, truncate_decimal, whole_part
from starforge.functions.keys import hash_key
from starforge.functions.text import blank_to_null, text_to_int, truncate_utf8
from starforge.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_text,
    epoch_ms_to_timestamp,
    weekday_number,
)


def test_blank_to_null_keeps_other_values_untrimmed(spark):
    df = spark.createDataFrame([("",), (" \t ",), (" a ",), (None,)], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == [None, None, " a ", None]


def test_truncate_utf8_cuts_at_character_boundary(spark):
    df = spark.createDataFrame([("DELETE",), ("abcé",), ("abc",), ("日本語",)], "s string")
    got = [r[0] for r in df.select(truncate_utf8("s", 4)).collect()]
    # é is two bytes, so only 'abc' fits in 4; each Japanese character is 3 bytes
    assert got == ["DELE", "abc", "abc", "日"]


def test_decimal_rounding_and_truncation(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.9,), (-2.9,), (None,)], "x double")
    r = df.select(
        round_decimal("x", 18, 0).alias("r"), truncate_decimal("x", 18, 0).alias("t"), whole_part("x").alias("w")
    ).collect()
    assert [x["r"] for x in r] == [Decimal(3), Decimal(-3), Decimal(3), Decimal(-3), None]
    assert [x["t"] for x in r] == [Decimal(2), Decimal(-2), Decimal(2), Decimal(-2), None]
    assert [x["w"] for x in r] == [2, -2, 2, -2, None]


def test_decimal_five_places(spark):
    df = spark.createDataFrame([(12.345675,), (-0.000004,)], "x double")
    r = df.select(truncate_decimal("x", 15, 5).alias("t")).collect()
    assert r[0]["t"] == Decimal("12.34567") and r[1]["t"] == Decimal("0.00000")


def test_timestamps_keep_or_drop_milliseconds(spark):
    df = spark.createDataFrame([(1546214400796,), (None,)], "ts long")
    r = df.select(
        epoch_ms_to_timestamp("ts").alias("ms"),
        epoch_ms_to_second("ts").alias("s"),
        epoch_ms_to_text("ts").alias("txt"),
    ).collect()
    assert r[0]["ms"] == dt.datetime(2018, 12, 31, 0, 0, 0, 796000)
    assert r[0]["s"] == dt.datetime(2018, 12, 31, 0, 0, 0)
    assert r[0]["txt"] == "2018-12-31 00:00:00"
    assert r[1]["ms"] is None and r[1]["s"] is None


def test_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 1),), (dt.datetime(2019, 1, 1, 1),)], "t timestamp_ntz")
    parts = calendar_parts("t")
    r = df.select(parts["week"].alias("w"), parts["year"].alias("y")).collect()
    assert [(x["y"], x["w"]) for x in r] == [(2018, 1), (2019, 1)]


def test_weekday_conventions_on_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 30, 12),)], "t timestamp_ntz")
    r = df.select(*[weekday_number("t", c).alias(c) for c in ("monday0", "sunday0", "sunday1")]).first()
    assert (r["monday0"], r["sunday0"], r["sunday1"]) == (6, 0, 1)


def test_hash_key_matches_md5_of_session_and_second(spark):
    df = spark.createDataFrame([(7, 1546214400796), (None, 1546214400796), (7, None)], "sid int, ts long")
    r = df.select(hash_key(F.col("sid"), epoch_ms_to_second("ts")).alias("k")).collect()
    assert r[0]["k"] == "6b217b02e7cf6b4560a42022b5123216"
    assert r[1]["k"] is None and r[2]["k"] is None


def test_text_to_int(spark):
    df = spark.createDataFrame([("42",), ("",), ("  ",), ("x1",), ("4.5",), ("99999999999",), (" 7 ",), (None,)], "s string")
    assert [r[0] for r in df.select(text_to_int("s")).collect()] == [42, None, None, None, None, None, 7, None]
