"""Fact tables and play-level results built from the landed log and catalogue.

Each function takes ``(spark, root)`` for a data folder and returns a lazy
DataFrame; ``*_SQL`` constants state the same result in portable SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.functions.keys import serial_key, unique_key
from starforge.functions.text import blank_to_null, text_to_int, truncate_utf8
from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.plans import star
from starforge.session import prepare, stored
from starforge.sources import tables

log = logging.getLogger(__name__)


def play_events(spark: SparkSession, root: str) -> DataFrame:
    """Song-play rows of the log by exact page equality, all columns unchanged."""
    prepare(spark)
    return star.plays_of(tables.activity_log(spark, root))


PLAY_EVENTS_SQL = "SELECT * FROM activity_log WHERE page = 'NextSong'"


def songplays_matched(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact: plays inner-joined to catalogue rows on title and artist."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root))
    return star.songplays_matched(plays, tables.song_catalog(spark, root))


SONGPLAYS_MATCHED_SQL = """
SELECT make_timestamp(e.ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(trim(e.userId), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(e.userId) AS INTEGER) END AS user_id,
       e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
       s.artist_location AS location, e.userAgent AS user_agent
FROM activity_log e JOIN song_catalog s ON s.title = e.song AND s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""


def songplays_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled-refresh fact: every play, left-joined on whole-second duration,
    MD5-keyed."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root))
    return star.songplays_hashed(plays, tables.song_catalog(spark, root))


SONGPLAYS_HASHED_SQL = """
WITH p AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS st,
         CAST(trunc(length) AS BIGINT) AS secs
  FROM activity_log WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.st AS start_time,
       CASE WHEN regexp_full_match(trim(p.userId), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(p.userId) AS INTEGER) END AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_catalog s
  ON s.title = p.song AND s.artist_name = p.artist AND CAST(trunc(s.duration) AS BIGINT) = p.secs
"""


def play_song_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct played (song, artist, length) resolved to one catalogue song."""
    prepare(spark)
    catalog = tables.song_catalog(spark, root, position=True)
    return star.play_song_lookup(
        star.plays_of(tables.activity_log(spark, root)),
        star.songs_first_wins(catalog),
        star.artists_last_wins(catalog),
    )


def cast_log_types(log_df: DataFrame) -> DataFrame:
    """Typed log rows to warehouse staging types: user id text to int (blank or
    non-integer text to null), epoch ms to a UTC timestamp, method cut to
    4 bytes; other columns unchanged."""
    return log_df.select(
        *[
            text_to_int("userId").alias("userId")
            if c == "userId"
            else epoch_ms_to_timestamp("ts").alias("ts")
            if c == "ts"
            else truncate_utf8("method", 4).alias("method")
            if c == "method"
            else F.col(c)
            for c in log_df.columns
        ]
    )


def load_cast_log(log_df: DataFrame) -> tuple[DataFrame, int]:
    """The log stored in warehouse staging types, and how many non-blank user
    ids are no 32-bit integers, counted while it is written."""
    bad = blank_to_null("userId").isNotNull() & text_to_int("userId").isNull()
    seen = Observation()
    counted = log_df.observe(seen, F.count_if(bad).alias("failed"))
    return stored(cast_log_types(counted), "log_staging_types"), seen.get["failed"]


def log_type_cast(spark: SparkSession, root: str) -> DataFrame:
    """The log in warehouse staging types; a warning tells how many user ids
    failed conversion."""
    prepare(spark)
    staged, failed = load_cast_log(tables.activity_log(spark, root))
    if failed:
        log.warning("%d user ids failed conversion", failed)
    return staged


def fact_serial_key_append(spark: SparkSession, root: str) -> DataFrame:
    """Dense serial keys in arrival order for the 2018 files, then continuing
    from the largest key for the appended 2019 files."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("ts").isNotNull())
    plays = plays.select("file_path", "ts", "sessionId", "itemInSession")
    order = [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]
    bucket = F.floor(F.col("ts") / 60000)
    first = serial_key(
        plays.where(F.col("file_path").startswith("log_data/2018/")), ["file_path"], bucket, order, 1
    )
    n1 = first.agg(F.max("songplay_id")).first()[0] or 0
    second = serial_key(
        plays.where(F.col("file_path").startswith("log_data/2019/")),
        ["file_path"],
        bucket,
        order,
        n1 + 1,
    )
    return first.unionByName(second).select(
        "songplay_id",
        "file_path",
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
    )


FACT_SERIAL_KEY_APPEND_SQL = """
WITH p AS (SELECT file_path, ts, sessionId, itemInSession FROM activity_log
           WHERE page = 'NextSong' AND ts IS NOT NULL),
b1 AS (SELECT row_number() OVER (ORDER BY file_path, ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS songplay_id, *
       FROM p WHERE file_path LIKE 'log_data/2018/%'),
b2 AS (SELECT (SELECT count(*) FROM b1)
              + row_number() OVER (ORDER BY file_path, ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS songplay_id, *
       FROM p WHERE file_path LIKE 'log_data/2019/%')
SELECT songplay_id, file_path, ts, sessionId AS session_id, itemInSession AS item_in_session FROM b1
UNION ALL
SELECT songplay_id, file_path, ts, sessionId, itemInSession FROM b2
"""


def play_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every play with a unique 64-bit id assigned without a global sequence."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root))
    return plays.select(unique_key().alias("play_id"), "sessionId", "itemInSession", "ts", "userId")


def songs_declared_schema_scan(spark: SparkSession, root: str) -> DataFrame:
    """Song records read with the declared ten-field schema plus the file path;
    fields a record lacks read as null, nothing is inferred."""
    from starforge.sources.files import scan_with_schema
    from starforge.schemas import SONG_SCHEMA

    prepare(spark)
    return scan_with_schema(spark, tables.table_path(root, "song_catalog"), SONG_SCHEMA, "parquet")


SONGS_DECLARED_SCHEMA_SCAN_SQL = """
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude,
       artist_longitude, duration, year, num_songs, file_path FROM song_catalog
"""



def _lookup_sql() -> str:
    from starforge.plans.dimensions import CATALOG_DIMENSIONS_CTE

    return CATALOG_DIMENSIONS_CTE


PLAY_SONG_LOOKUP_SQL = (
    "WITH " + _lookup_sql() + """,
keys AS (SELECT DISTINCT song, artist, length FROM activity_log WHERE page = 'NextSong')
SELECT k.song, k.artist, k.length, l.song_id, l.artist_id
FROM keys k LEFT JOIN song_lookup l
  ON l.title = k.song AND l.name = k.artist AND l.duration = CAST(k.length AS FLOAT)
"""
)
