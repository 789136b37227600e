"""The warehouse load: stage both inputs with load-time cleaning, then append
the five star tables from the whole staging tables, warehouse-style.

Staging is appended to, never emptied by the load itself, so running the
load twice without dropping the tables multiplies rows exactly as a
warehouse does. Rows that would put a null into a NOT NULL column are left
out and counted. The fact and the users table are bucketed on the user id
(co-located for joins on it) and the fact is sorted by start time.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.keys import unique_key
from starforge.functions.text import text_to_int
from starforge.operators.aggregates import table_counts
from starforge.operators.clean import blanks_to_null, truncate_strings
from starforge.operators.tables import (
    create_tables,
    drop_tables,
    load_append,
    read_table,
    reset_database,
)
from starforge.plans import star
from starforge.plans.specs import WAREHOUSE, WAREHOUSE_NOT_NULL
from starforge.schemas import LOG_WIDTHS, SONG_WIDTHS
from starforge.session import prepare, scratch_path
from starforge.sources import tables
from starforge.sources.files import write_clustered

log = logging.getLogger(__name__)

TABLE_ORDER = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]


def stage_events(log_df: DataFrame) -> DataFrame:
    """Log rows as staged: blank text to null, text cut to its byte width
    (method 4, else 256), user id as int."""
    cleaned = truncate_strings(blanks_to_null(log_df, [c for c in LOG_WIDTHS]), LOG_WIDTHS)
    return cleaned.withColumn("userId", text_to_int("userId"))


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Song records as staged: blank text to null, text cut to 256 bytes."""
    return truncate_strings(blanks_to_null(catalog, list(SONG_WIDTHS)), SONG_WIDTHS)


def _append_checked(df: DataFrame, database: str, table: str, left_out: dict) -> None:
    cols = WAREHOUSE[table].schema.fieldNames()
    df = df.select(*cols)
    nn = WAREHOUSE_NOT_NULL[table]
    path = f"{scratch_root(df)}/_{table}_{uuid.uuid4().hex[:10]}"
    df.withColumn("_ok", _not_null(nn)).write.parquet(path)
    staged = df.sparkSession.read.parquet(path)
    left_out[table] = left_out.get(table, 0) + staged.where(~F.col("_ok")).count()
    load_append(staged.where(F.col("_ok")).select(*cols), database, table)


def _not_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def scratch_root(df: DataFrame) -> str:
    from starforge.session import work_root

    return work_root(df.sparkSession)


def run_warehouse(spark: SparkSession, catalog: DataFrame, log_df: DataFrame, database: str) -> dict:
    """Stage, then append users, songs, artists, time and songplays from the
    whole staging tables. Returns the rows left out per table for NOT NULL."""
    prepare(spark)
    load_append(stage_events(log_df).select(*WAREHOUSE["staging_events"].schema.fieldNames()), database, "staging_events")
    load_append(stage_songs(catalog).select(*WAREHOUSE["staging_songs"].schema.fieldNames()), database, "staging_songs")
    events = read_table(spark, database, "staging_events")
    songs_st = read_table(spark, database, "staging_songs")
    plays = star.plays_of(events)
    left_out: dict[str, int] = {}

    users = star.users_new(
        read_table(spark, database, "users"),
        plays.withColumn("userId", F.col("userId").cast("string")),
    )
    _append_checked(users, database, "users", left_out)
    _append_checked(star.songs_distinct(songs_st), database, "songs", left_out)
    _append_checked(star.artists_not_null(songs_st), database, "artists", left_out)
    _append_checked(star.time_distinct_events(events), database, "time", left_out)

    last = read_table(spark, database, "songplays").agg(F.max("songplay_id")).first()[0]
    start = 0 if last is None else last + 1
    fact = star.songplays_matched(plays.withColumn("userId", F.col("userId").cast("string")), songs_st)
    fact = fact.withColumn("songplay_id", unique_key() + F.lit(start))
    _append_checked(fact, database, "songplays", left_out)
    if any(left_out.values()):
        log.warning("rows left out for NOT NULL columns: %s", left_out)
    return left_out


def _fresh(spark: SparkSession) -> str:
    database = f"warehouse_{uuid.uuid4().hex[:10]}"
    reset_database(spark, database, scratch_path(spark, database))
    return database


def _counts(spark: SparkSession, database: str) -> DataFrame:
    return table_counts(spark, {t: read_table(spark, database, t) for t in TABLE_ORDER})


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Drop and create all tables, load once, and count rows of all seven."""
    prepare(spark)
    database = _fresh(spark)
    drop_tables(spark, database, WAREHOUSE.values())
    create_tables(spark, database, WAREHOUSE.values())
    run_warehouse(spark, tables.song_catalog(spark, root), tables.activity_log(spark, root), database)
    return _counts(spark, database)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load twice with nothing emptied in between; count rows of all seven tables."""
    prepare(spark)
    database = _fresh(spark)
    create_tables(spark, database, WAREHOUSE.values())
    catalog, log_df = tables.song_catalog(spark, root), tables.activity_log(spark, root)
    run_warehouse(spark, catalog, log_df, database)
    run_warehouse(spark, catalog, log_df, database)
    return _counts(spark, database)


def clustered_fact_write(spark: SparkSession, root: str, n_buckets: int = 8) -> DataFrame:
    """Store the warehouse fact as a table bucketed on user id into
    ``n_buckets`` and sorted by start time within buckets; read it back."""
    prepare(spark)
    database = _fresh(spark)
    fact = star.songplays_matched(
        star.plays_of(tables.activity_log(spark, root)), tables.song_catalog(spark, root)
    )
    name = f"{database}.songplays"
    write_clustered(fact, name, "user_id", "start_time", n_buckets)
    return spark.table(name)


# Row counts of one warehouse load into empty tables, stated in SQL. Text
# that is empty or all white space counts as null, as staging makes it.
WAREHOUSE_STAR_LOAD_SQL = r"""
WITH e AS (
  SELECT CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE userId END AS uid, ts, page,
         CASE WHEN regexp_full_match(firstName, '\s*') THEN NULL ELSE firstName END AS firstName,
         CASE WHEN regexp_full_match(lastName, '\s*') THEN NULL ELSE lastName END AS lastName,
         CASE WHEN regexp_full_match(level, '\s*') THEN NULL ELSE level END AS level,
         CASE WHEN regexp_full_match(userAgent, '\s*') THEN NULL ELSE userAgent END AS userAgent,
         CASE WHEN regexp_full_match(song, '\s*') THEN NULL ELSE song END AS song,
         CASE WHEN regexp_full_match(artist, '\s*') THEN NULL ELSE artist END AS artist,
         sessionId
  FROM activity_log),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(uid), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(uid) AS INTEGER) END AS user_id
      FROM e WHERE page = 'NextSong'),
s AS (
  SELECT CASE WHEN regexp_full_match(song_id, '\s*') THEN NULL ELSE song_id END AS song_id,
         CASE WHEN regexp_full_match(title, '\s*') THEN NULL ELSE title END AS title,
         CASE WHEN regexp_full_match(artist_id, '\s*') THEN NULL ELSE artist_id END AS artist_id,
         CASE WHEN regexp_full_match(artist_name, '\s*') THEN NULL ELSE artist_name END AS artist_name,
         CASE WHEN regexp_full_match(artist_location, '\s*') THEN NULL ELSE artist_location END
           AS artist_location,
         artist_latitude, artist_longitude, year, duration
  FROM song_catalog)
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM activity_log) AS n_rows
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_catalog)
UNION ALL SELECT 'users', (SELECT count(*) FROM p WHERE user_id IS NOT NULL AND firstName IS NOT NULL
                           AND lastName IS NOT NULL AND level IS NOT NULL)
UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                           FROM s) WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL)
UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
                             artist_latitude, artist_longitude FROM s WHERE artist_id IS NOT NULL)
                             WHERE artist_name IS NOT NULL)
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts) FROM activity_log)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM p JOIN s ON s.title = p.song AND s.artist_name = p.artist
                               WHERE p.ts IS NOT NULL AND p.user_id IS NOT NULL AND p.level IS NOT NULL
                                 AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
                                 AND p.sessionId IS NOT NULL AND p.userAgent IS NOT NULL)
"""
