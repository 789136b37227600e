"""Writers and readers: refusing existing paths, partitions, buckets, JDBC."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starforge.plans import  star, warehouse
from starforge.schemas import LOG_SCHEMA
from starforge.session import scratch_path
from starforge.sources import tables
from starforge.sources.files import (
    file_manifest,
    overwrite_partitioned,
    scan_json_recursive,
    scan_parquet,
    write_parquet,
)

from helpers import rows_of


def test_parquet_round_trip_and_refusal(spark, odd):
    log = tables.activity_log(spark, odd)
    path = scratch_path(spark, "rt")
    write_parquet(log, path)
    back = scan_parquet(spark, path, LOG_SCHEMA)
    assert back.schema == log.schema
    assert rows_of(back) == rows_of(log)
    with pytest.raises(AnalysisException):
        write_parquet(log.limit(1), path)
    assert spark.read.parquet(path).count() == log.count()


def test_small_folders_cost_few_files_and_parents(spark):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(200).select("id", (F.col("id") % 20).alias("year"), F.concat(F.lit("A"), "id").alias("artist_id"))
    path = scratch_path(spark, "small_folders")
    overwrite_partitioned(rows, path, ["year", "artist_id"])
    written = Path(path.removeprefix("file:"))
    assert not list(written.rglob("*.crc"))
    parts = list(written.rglob("*.parquet"))
    assert len(parts) == 200
    # tasks hold neighbouring folders, so few of them make the same parent folder
    made = {(p.name.split("-")[1], p.parent.parent.name) for p in parts}
    assert 20 <= len(made) < 20 + n


def test_clustered_fact_keeps_rows_and_buckets_users(spark, sf001):
    t = warehouse.clustered_fact_write(spark, sf001, n_buckets=4)
    fact = star.songplays_matched(star.plays_of(tables.activity_log(spark, sf001)), tables.song_catalog(spark, sf001))
    assert rows_of(t) == rows_of(fact)
    per_bucket = t.select("user_id", F.input_file_name().alias("f")).distinct()
    buckets = per_bucket.withColumn("b", F.regexp_extract("f", r"_(\d{5})(\.c\d+)?\.", 1))
    assert buckets.groupBy("user_id").agg(F.countDistinct("b").alias("n")).where("n > 1").count() == 0


def test_recursive_json_scan_and_manifest(spark, tmp_path):
    # a tiny landing tree made up for the test
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "one.json").write_text('{"song_id": "S1"}\n{"song_id": "S2"}\n')
    (tmp_path / "a" / "empty.json").write_text("")
    (tmp_path / "a" / "notes.txt").write_text("not data")
    schema = "song_id string"
    rows = scan_json_recursive(spark, str(tmp_path), spark.createDataFrame([], schema).schema)
    assert sorted(r["file_path"] for r in rows.collect()) == ["a/b/one.json", "a/b/one.json"]
    listing = spark.createDataFrame([("a/b/one.json",), ("a/empty.json",)], "file_path string")
    assert rows_of(file_manifest(listing, rows)) == [("a/b/one.json", 2), ("a/empty.json", 0)]


def test_read_lines_numbers_lines(spark, tmp_path):
    # made-up log lines, one of them blank
    (tmp_path / "log_data").mkdir()
    (tmp_path / "log_data" / "a.json").write_text('{"ts": 1}\n\n{"ts": 2}\n')
    from starforge.sources.files import read_lines

    got = rows_of(read_lines(spark, f"{tmp_path}/log_data/*.json", str(tmp_path)))
    want = [("log_data/a.json", 1, '{"ts": 1}'), ("log_data/a.json", 2, ""), ("log_data/a.json", 3, '{"ts": 2}')]
    assert got == sorted(want, key=repr)


def test_find_song_and_sql_transform(spark):
    from starforge.operators.clean import cast_to_schema, project_rename
    from starforge.operators.tables import sql_transform
    from pyspark.sql import types as T

    from helpers import song, song_frame

    cat = song_frame(spark, [song(duration=201.73016)])
    found = star.find_song(star.songs_first_wins(cat), star.artists_last_wins(cat), "Low Tide", "Harbour Trio", 201.73016)
    assert rows_of(found) == [("SO00000001", "AR00000001")]
    renamed = project_rename(cat, {"artist_name": "name", "song_id": "id"})
    assert renamed.columns == ["name", "id"]
    out = sql_transform(spark, "SELECT count(*) AS n FROM cat_view", cat_view=cat)
    assert out.first()["n"] == 1
    typed = cast_to_schema(
        spark.createDataFrame([(" 12", " ", "1.5")], "a string, b string, c string"),
        {"a": T.IntegerType(), "b": T.IntegerType(), "c": T.DoubleType()},
    )
    assert typed.first() == (12, None, 1.5)
