"""Reports, constraint checks and loads on small rows made up for the tests."""

import datetime as dt
import json

import pytest

from helpers import log_frame, play, rows_of, song, song_frame
from starforge.operators.tables import read_table, reset_database
from starforge.plans import approx, facts, refresh, relational, reports
from starforge.session import scratch_path

USERS = "user_id int, first_name string, last_name string, gender string, level string"
SECOND = dt.datetime(2018, 12, 31, 0, 0, 0)


def at(seconds):
    return 1546214400000 + 1000 * seconds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with two plays in one second, a null session, and catalogue repeats."""
    root = tmp_path_factory.mktemp("data")
    log = [
        play(ts=at(0)), play(ts=at(0)), play(ts=at(5), userId="7", song="Café ", artist="Harbour Trio"),
        play(ts=at(9), userId="", song="High Tide", sessionId=None), play(ts=None, song="Low Tide", length=99.0),
        play(ts=at(20), userId="x1", song="Absent", method="DELETE"), play(ts=at(30), page="Home", song=None),
        play(ts=at(40), song="Low Tide", artist="Others"),
    ]
    catalog = [
        song(), song(song_id="SO2", title="CAFÉ", artist_id="AR2"), song(song_id="SO3", title="High Tide", artist_id=None),
        song(song_id=None, title="  ", artist_latitude=-2.9, duration=2.9, artist_name="é" * 200),
    ]
    log_frame(spark, log).write.parquet(str(root / "activity_log.parquet"))
    song_frame(spark, catalog).write.parquet(str(root / "song_catalog.parquet"))
    spark.createDataFrame([(42, "Robin", "Vale", "F", "free")], USERS).write.parquet(str(root / "known_users.parquet"))
    return str(root)


def test_unmatched_plays_tell_why(spark, folder):
    got = {(r["song"], r["artist"]): (r["n_plays"], r["reason"]) for r in reports.unmatched_play_report(spark, folder).collect()}
    assert got == {
        ("Low Tide", "Harbour Trio"): (1, "length"), ("Café ", "Harbour Trio"): (1, "text_form"),
        ("Absent", "Harbour Trio"): (1, "absent"), ("Low Tide", "Others"): (1, "artist"),
    }


def test_log_types_are_cast_and_failures_counted(spark, folder):
    staged, failed = facts.load_cast_log(spark.read.parquet(f"{folder}/activity_log.parquet"))
    rows = staged.collect()
    assert failed == 1 and len(rows) == 8
    assert sorted((r["userId"] for r in rows), key=str) == [42] * 5 + [7] + [None] * 2
    assert {r["method"] for r in rows} == {"PUT", "DELE"} and SECOND in {r["ts"] for r in rows}
    assert rows_of(facts.log_type_cast(spark, folder)) == rows_of(staged)


def test_every_play_gets_its_own_id(spark, folder):
    ids = [r["play_id"] for r in facts.play_unique_ids(spark, folder).collect()]
    assert len(ids) == len(set(ids)) == 7 and None not in ids


def test_constraint_reports(spark, folder):
    nulls = {(r["table_name"], r["column_name"]): r["n_null"] for r in refresh.not_null_violations(spark, folder).collect()}
    # the play without a time and the one without a session have no hash key
    assert nulls == {
        ("songplays", "songplay_id"): 2, ("songplays", "start_time"): 1, ("songplays", "user_id"): 2,
        ("users", "user_id"): 1, ("songs", "song_id"): 1, ("artists", "artist_id"): 1, ("time", "start_time"): 0,
    }
    counts = {r["table_name"]: r["n_null"] for r in refresh.key_null_counts(spark, folder).collect()}
    assert counts == {"users": 1, "songs": 1, "artists": 1, "time": 0, "songplays": 2}
    repeats = {(r["table_name"], r["key_value"]): r["n_rows"] for r in refresh.primary_key_violations(spark, folder).collect()}
    assert repeats.pop(("time", "2018-12-31 00:00:00")) == 2
    hashed = [k for k in repeats if k[0] == "songplays" and k[1] is not None]
    assert len(hashed) == 1 and repeats.pop(hashed[0]) == 2  # two plays of one session in one second
    assert repeats == {
        ("songplays", None): 2, ("users", None): 1, ("songs", None): 1, ("artists", None): 1, ("artists", "AR00000001"): 2,
    }


def test_orphans_are_counted_per_value(spark, folder):
    got = {(r["reference"], r["key_value"]): r["n_rows"] for r in refresh.foreign_key_orphans(spark, folder).collect()}
    # user 7 is unknown; song SO3 has no artist, so it is in no songs table
    assert got == {("user_id", "7"): 1, ("song_id", "SO3"): 1}


def test_plays_of_unnamed_users_are_loaded_and_reruns_leave_no_copies(spark):
    database = "relational_reruns"
    reset_database(spark, database, scratch_path(spark, database))
    log = log_frame(spark, [play(), play(userId="8", firstName=None, ts=at(60)), play(userId="x")])
    users = spark.createDataFrame([], USERS)
    for load in (1, 2):
        done = relational.run_relational(spark, song_frame(spark, [song()]), log, users, database)
        assert (done.fact_rows, done.unresolved_users, done.rejected_rows) == (2, 1, 1)
        assert read_table(spark, database, "songplays").count() == 2 * load
    assert read_table(spark, database, "users").count() == 1
    names = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    assert names == {"songplays", "users", "songs", "artists", "time", "rejected_plays"}


def test_top_songs_keep_null_artists_apart(spark, tmp_path):
    rows = [play(artist=None)] * 3 + [play(artist="")] * 2 + [play(song=None)] * 9 + [play(song='"{,')]
    log_frame(spark, rows).write.parquet(str(tmp_path / "activity_log.parquet"))
    got = rows_of(approx.approx_top_songs(spark, str(tmp_path), support=0.2))
    assert got == [("Low Tide", "", 2), ("Low Tide", None, 3)]
