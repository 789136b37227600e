"""Rows must not vanish or turn null unnoticed. All records here are made up for the tests."""

import datetime as dt
import json

from helpers import log_frame, play, song, song_frame
from pyspark.sql import functions as F

from starforge.functions.keys import serial_key
from starforge.plans import refresh
from starforge.session import scratch_path
from starforge.sources import tables
from starforge.sources.files import relative_path


def test_serial_key_keeps_rows_with_a_null_group(spark):
    df = spark.createDataFrame([(None, 3), ("a", 1), (None, 2)], "g string, ts long")
    got = serial_key(df, ["g"], None, [F.col("ts")], name="id").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(None, 2, 1), (None, 3, 2), ("a", 1, 3)]


def test_relative_path_takes_the_whole_root_at_its_first_place(spark):
    cases = [("file:///data/log_data/2018/a.json", "/data"), ("s3a://data/log_data/2018/a.json", "s3a://data"),
             ("file:/x/data/log_data/2018/a.json", "file:///x/data/")]
    for uri, root in cases:
        got = spark.range(1).select(relative_path(F.lit(uri), root)).first()[0]
        assert got == "log_data/2018/a.json"


def test_backfill_replaces_a_month_that_became_empty(spark):
    out, catalog = scratch_path(spark, "backfill"), song_frame(spark, [song()])
    month = dt.datetime(2018, 12, 1)
    assert refresh.backfill_month(spark, log_frame(spark, [play()]), catalog, month, out).count() == 1
    assert refresh.backfill_month(spark, log_frame(spark, []), catalog, month, out).count() == 0
    assert refresh.backfill_month(spark, log_frame(spark, []), catalog, month, scratch_path(spark, "new")).count() == 0


def test_catalogue_rows_have_their_stored_position(spark, tmp_path):
    path = str(tmp_path / "song_catalog.parquet")
    first = song_frame(spark, [song(year=2000)])
    later = song_frame(spark, [song(year=2001), *[song(song_id=f"SO{i}") for i in range(5000)]])
    first.coalesce(1).write.parquet(path)
    later.coalesce(1).write.mode("append").parquet(path)
    rows = tables.song_catalog(spark, str(tmp_path), position=True).where("song_id = 'SO00000001'")
    names = sorted(p.name for p in (tmp_path / "song_catalog.parquet").glob("part-*.parquet"))
    got = [r["_pos"]["file_name"] for r in rows.orderBy("_pos").collect()]
    assert got == names and rows.select("_pos.row_index").distinct().count() == 1
