"""Edge cases of the star builders on small made-up rows."""

import datetime as dt


from starforge.plans import star

from helpers import log_frame, play, rows_of, song, song_frame

KNOWN = "user_id long, first_name string, last_name string, gender string, level string"


def test_users_latest_versus_merge(spark):
    log = log_frame(
        spark,
        [
            play(ts=1000, level="free", lastName="Vale"),
            play(ts=2000, level="paid", lastName="Vane", itemInSession=1),
        ],
    )
    plays = star.plays_of(log)
    latest = rows_of(star.users_latest(plays))
    assert latest == [("42", "Robin", "Vane", "F", "paid")]
    merged = rows_of(star.users_upsert(spark.createDataFrame([], KNOWN), plays))
    assert merged == [(42, "Robin", "Vale", "F", "paid")]
    assert len(rows_of(star.users_distinct(plays))) == 2


def test_older_play_arriving_last(spark):
    # the paid play happened earlier but sits in a later file
    log = log_frame(
        spark,
        [
            play(ts=2000, level="free", file_path="log_data/2018/12/a.json"),
            play(ts=1000, level="paid", file_path="log_data/2018/12/b.json"),
        ],
    )
    plays = star.plays_of(log)
    assert rows_of(star.users_latest(plays).select("level")) == [("free",)]
    assert rows_of(star.users_upsert(spark.createDataFrame([], KNOWN), plays).select("level")) == [("paid",)]


def test_known_user_keeps_names(spark):
    known = spark.createDataFrame([(42, "Rob", "Old", None, "free")], KNOWN)
    plays = star.plays_of(log_frame(spark, [play(level="paid")]))
    assert rows_of(star.users_upsert(known, plays)) == [(42, "Rob", "Old", None, "paid")]


def test_song_with_two_years(spark):
    # byte order puts the re-issue file ("...-1.json") before the original
    cat = song_frame(spark, [song(year=2000), song(year=2001, file_path="song_data/A/A/A/TRAAA00000001-1.json")])
    assert len(rows_of(star.songs_distinct(cat))) == 2
    assert rows_of(star.songs_first_wins(cat).select("year")) == [(2001,)]


def test_artist_later_null_location(spark):
    cat = song_frame(
        spark,
        [song(artist_location="Northport"), song(song_id="SO2", artist_location=None, file_path="song_data/B.json")],
    )
    assert len(rows_of(star.artists_distinct(cat))) == 2
    assert rows_of(star.artists_last_wins(cat).select("location")) == [(None,)]


def test_null_artist_id(spark):
    cat = song_frame(spark, [song(artist_id=None), song(song_id="SO2", artist_id="AR2")])
    assert (None,) in rows_of(star.artists_distinct(cat).select("artist_id"))
    assert rows_of(star.artists_not_null(cat).select("artist_id")) == [("AR2",)]


def test_matching_rules(spark):
    cat = song_frame(spark, [song(duration=200.2)])
    log = log_frame(spark, [play(length=200.7), play(song="Unknown", itemInSession=1)])
    plays = star.plays_of(log)
    songs, artists = star.songs_first_wins(cat), star.artists_last_wins(cat)
    fact = star.songplays_lookup(plays, songs, artists)
    assert rows_of(fact.select("song_id")) == [(None,), (None,)]
    assert rows_of(star.songplays_matched(plays, cat).select("song_id")) == [("SO00000001",)]
    hashed = rows_of(star.songplays_hashed(plays, cat).select("song_id"))
    assert sorted(hashed, key=repr) == sorted([("SO00000001",), (None,)], key=repr)


def test_same_title_two_artists(spark):
    cat = song_frame(spark, [song(), song(song_id="SO2", artist_id="AR2", artist_name="Other")])
    plays = star.plays_of(log_frame(spark, [play()]))
    assert len(star.songplays_matched(plays, cat).collect()) == 1
    time = star.time_per_play(plays)
    chained = star.songplays_chained(plays, star.songs_distinct(cat), star.artists_distinct(cat), time)
    assert len(chained.collect()) == 2


def test_two_plays_in_one_second(spark):
    cat = song_frame(spark, [song()])
    log = log_frame(spark, [play(ts=1546214400100), play(ts=1546214400200, itemInSession=1)])
    plays = star.plays_of(log)
    assert len(star.time_distinct_plays(plays).collect()) == 2
    per_play = star.time_per_play(plays)
    assert len(set(per_play.collect())) == 1 and per_play.count() == 2
    chained = star.songplays_chained(plays, star.songs_distinct(cat), star.artists_distinct(cat), per_play)
    assert chained.count() == 4
    assert chained.select("songplay_id").distinct().count() == 4
    hashed = star.songplays_hashed(plays, cat)
    assert hashed.count() == 2 and hashed.select("songplay_id").distinct().count() == 1


def test_anonymous_event_only_in_event_time(spark):
    log = log_frame(spark, [play(page="Home", userId="", ts=5000), play(ts=6000)])
    assert star.time_distinct_events(log).count() == 2
    assert star.time_distinct_plays(star.plays_of(log)).count() == 1
    assert rows_of(star.users_distinct(star.plays_of(log)).select("user_id")) == [(42,)]


def test_page_equality_is_exact(spark):
    log = log_frame(spark, [play(), play(page="nextsong"), play(page="NextSong "), play(page=None)])
    assert star.plays_of(log).count() == 1


def test_time_dimensions_weekdays(spark):
    plays = star.plays_of(log_frame(spark, [play(ts=1546128000000)]))  # Sunday 2018-12-30
    assert rows_of(star.time_distinct_plays(plays).select("weekday")) == [(6,)]
    assert rows_of(star.time_distinct_events(plays).select("weekday")) == [(0,)]
    assert rows_of(star.time_per_play(plays).select("weekday")) == [(1,)]
    fact = star.songplays_hashed(plays, song_frame(spark, [song()]))
    assert rows_of(star.time_per_fact(fact).select("month", "weekday")) == [("12", "0")]


def test_relational_fact_rejects_and_keys(spark):
    log = log_frame(spark, [play(ts=None), play(userId="", itemInSession=1), play(itemInSession=2), play(itemInSession=3)])
    cat = song_frame(spark, [song()])
    fact = star.songplays_lookup(star.plays_of(log), star.songs_first_wins(cat), star.artists_last_wins(cat), start=5)
    got = rows_of(fact.select("songplay_id", "song_id"))
    assert got == [(5, "SO00000001"), (6, "SO00000001")]
    assert star.rejected_plays(star.plays_of(log)).count() == 2
    assert fact.first()["start_time"] == dt.datetime(2018, 12, 31, 0, 0, 0, 796000)


def test_lookup_smallest_song_id(spark):
    cat = song_frame(spark, [song(song_id="SO9"), song(song_id="SO3", file_path="song_data/Z.json")])
    lk = star.play_song_lookup(star.plays_of(log_frame(spark, [play()])), star.songs_first_wins(cat), star.artists_last_wins(cat))
    assert rows_of(lk.select("song_id")) == [("SO3",)]
