"""Each query with a SQL statement of its result is compared with that SQL run
by DuckDB over the same tables, on the regular and the odd data."""

import os

import duckdb
import pytest

from starforge.plans import audience, dimensions, facts, relational, reports

from helpers import rows_of, same_rows

CASES = {
    "plays_by_hour": (reports.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    "daily_active_users": (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "user_session_summary": (reports.user_session_summary, reports.USER_SESSION_SUMMARY_SQL),
    "late_arrival_report": (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    "plan_change_events": (reports.plan_change_events, reports.PLAN_CHANGE_EVENTS_SQL),
    "user_level_changes": (reports.user_level_changes, reports.USER_LEVEL_CHANGES_SQL),
    "session_user_attribution": (reports.session_user_attribution, reports.SESSION_USER_ATTRIBUTION_SQL),
    "plays_by_calendar_week": (reports.plays_by_calendar_week, reports.PLAYS_BY_CALENDAR_WEEK_SQL),
    "duplicate_event_rows": (reports.duplicate_event_rows, reports.DUPLICATE_EVENT_ROWS_SQL),
    "file_manifest": (reports.file_manifest, reports.FILE_MANIFEST_SQL),
    "listening_streaks": (reports.listening_streaks, reports.LISTENING_STREAKS_SQL),
    "top_songs_by_plays": (reports.top_songs_by_plays, reports.TOP_SONGS_BY_PLAYS_SQL),
    "artist_listener_reach": (reports.artist_listener_reach, reports.ARTIST_LISTENER_REACH_SQL),
    "songs_distinct": (dimensions.songs_distinct, dimensions.SONGS_DISTINCT_SQL),
    "artists_distinct": (dimensions.artists_distinct, dimensions.ARTISTS_DISTINCT_SQL),
    "catalogue_conflicts_report": (dimensions.catalogue_conflicts_report, dimensions.CATALOGUE_CONFLICTS_REPORT_SQL),
    "time_distinct_plays": (dimensions.time_distinct_plays, dimensions.TIME_DISTINCT_PLAYS_SQL),
    "time_distinct_events": (dimensions.time_distinct_events, dimensions.TIME_DISTINCT_EVENTS_SQL),
    "time_per_play": (dimensions.time_per_play, dimensions.TIME_PER_PLAY_SQL),
    "songs_first_wins": (dimensions.songs_first_wins, dimensions.SONGS_FIRST_WINS_SQL),
    "artists_last_wins": (dimensions.artists_last_wins, dimensions.ARTISTS_LAST_WINS_SQL),
    "catalog_song_artist_join": (dimensions.catalog_song_artist_join, dimensions.CATALOG_SONG_ARTIST_JOIN_SQL),
    "play_events": (facts.play_events, facts.PLAY_EVENTS_SQL),
    "songplays_matched": (facts.songplays_matched, facts.SONGPLAYS_MATCHED_SQL),
    "songplays_hashed": (facts.songplays_hashed, facts.SONGPLAYS_HASHED_SQL),
    "play_song_lookup": (facts.play_song_lookup, facts.PLAY_SONG_LOOKUP_SQL),
    "fact_serial_key_append": (facts.fact_serial_key_append, facts.FACT_SERIAL_KEY_APPEND_SQL),
    "songs_declared_schema_scan": (facts.songs_declared_schema_scan, facts.SONGS_DECLARED_SCHEMA_SCAN_SQL),
    "relational_star_load": (relational.relational_star_load, relational.RELATIONAL_STAR_LOAD_SQL),
    "signup_cohort_retention": (audience.signup_cohort_retention, audience.SIGNUP_COHORT_RETENTION_SQL),
    "play_report_subtotals": (audience.play_report_subtotals, audience.PLAY_REPORT_SUBTOTALS_SQL),
    "peak_open_sessions": (audience.peak_open_sessions, audience.PEAK_OPEN_SESSIONS_SQL),
    "advert_before_upgrade": (audience.advert_before_upgrade, audience.ADVERT_BEFORE_UPGRADE_SQL),
    "artist_listening_time": (audience.artist_listening_time, audience.ARTIST_LISTENING_TIME_SQL),
}

TABLES = ["activity_log", "song_catalog", "raw_log_lines", "landing_files", "known_users", "quality_checks"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got = rows_of(fn(spark, folder))
    want = duck(folder).execute(sql).fetchall()
    assert same_rows(got, want), name
