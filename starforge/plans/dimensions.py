"""Dimension tables built from the landed song catalogue and activity log.

Each function takes ``(spark, root)`` for a data folder and returns a lazy
DataFrame; ``*_SQL`` constants state the same result in portable SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.decimals import round_decimal, truncate_decimal
from starforge.plans import star
from starforge.session import prepare
from starforge.sources import tables


def songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as distinct five-column song rows."""
    prepare(spark)
    return star.songs_distinct(tables.song_catalog(spark, root))


SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""


def artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as distinct renamed artist rows."""
    prepare(spark)
    return star.artists_distinct(tables.song_catalog(spark, root))


ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""


def artists_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse artists: blanks to null, non-null ids, distinct, decimal(15,5)."""
    prepare(spark)
    return star.artists_not_null(tables.song_catalog(spark, root))


def songs_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension where the first-arriving record per song id wins."""
    prepare(spark)
    return star.songs_first_wins(tables.song_catalog(spark, root, position=True))


def artists_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension where the last-arriving record per artist id wins."""
    prepare(spark)
    return star.artists_last_wins(tables.song_catalog(spark, root, position=True))


def catalog_song_artist_join(spark: SparkSession, root: str) -> DataFrame:
    """The searchable catalogue: first-wins songs joined to last-wins artists."""
    prepare(spark)
    catalog = tables.song_catalog(spark, root, position=True)
    songs = star.songs_first_wins(catalog)
    artists = star.artists_last_wins(catalog).select("artist_id", "name")
    return songs.join(artists, "artist_id").select(
        "song_id", "title", "duration", "artist_id", "name"
    )


def catalogue_conflicts_report(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist ids whose catalogue records disagree, with the number of
    records and of distinct variants; these are the ids where first-wins,
    last-wins and distinct loads build different dimensions."""
    prepare(spark)
    catalog = tables.song_catalog(spark, root)

    def conflicts(kind: str, key: str, fields: list[str]) -> DataFrame:
        variants = (
            catalog.where(F.col(key).isNotNull())
            .groupBy(key, *fields)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            variants.groupBy(key)
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "n_rows", "n_variants")
        )

    return conflicts("song", "song_id", ["title", "artist_id", "year", "duration"]).unionByName(
        conflicts(
            "artist",
            "artist_id",
            ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
        )
    )


CATALOGUE_CONFLICTS_REPORT_SQL = """
WITH s AS (SELECT song_id AS id, count(*) AS n
           FROM song_catalog WHERE song_id IS NOT NULL
           GROUP BY song_id, title, artist_id, year, duration),
     a AS (SELECT artist_id AS id, count(*) AS n
           FROM song_catalog WHERE artist_id IS NOT NULL
           GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude)
SELECT 'song' AS kind, id, sum(n)::BIGINT AS n_rows, count(*) AS n_variants
FROM s GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'artist' AS kind, id, sum(n)::BIGINT AS n_rows, count(*) AS n_variants
FROM a GROUP BY id HAVING count(*) > 1
"""


def coordinate_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates and durations fitted to fixed decimals: rounding as an
    insert does, truncating as a bulk load does."""
    prepare(spark)
    c = tables.song_catalog(spark, root)
    return c.select(
        "song_id",
        "artist_id",
        round_decimal("artist_latitude", 15, 5).alias("lat5"),
        round_decimal("artist_longitude", 15, 5).alias("lon5"),
        truncate_decimal("artist_latitude", 18, 0).alias("lat0"),
        truncate_decimal("artist_longitude", 18, 0).alias("lon0"),
        truncate_decimal("duration", 18, 0).alias("dur0"),
        round_decimal("duration", 18, 0).alias("dur0r"),
    )


def users_latest_play(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension from each user's latest play."""
    prepare(spark)
    return star.users_latest(star.plays_of(tables.activity_log(spark, root)))


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct user rows of plays, user id as int."""
    prepare(spark)
    return star.users_distinct(star.plays_of(tables.activity_log(spark, root)))


def users_level_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Plays merged into the stored users: names kept, level from the last play."""
    prepare(spark)
    return star.users_upsert(
        tables.load(spark, root, "known_users"),
        star.plays_of(tables.activity_log(spark, root)),
    )


def new_users_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Plays whose user id is NOT IN the stored users (SQL null semantics)."""
    prepare(spark)
    target = tables.load(spark, root, "known_users").select(
        F.col("user_id").cast("int").alias("user_id")
    )
    return star.users_new(target, star.plays_of(tables.activity_log(spark, root)))


def time_distinct_plays(spark: SparkSession, root: str) -> DataFrame:
    """Relational time dimension: distinct play times in ms, Monday = 0."""
    prepare(spark)
    return star.time_distinct_plays(star.plays_of(tables.activity_log(spark, root)))


TIME_DISTINCT_PLAYS_SQL = """
SELECT DISTINCT make_timestamp(ts * 1000) AS start_time,
  CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
  CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
  CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
  CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
  CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
"""


def time_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse time dimension: distinct event times of any page, Sunday = 0."""
    prepare(spark)
    return star.time_distinct_events(tables.activity_log(spark, root))


TIME_DISTINCT_EVENTS_SQL = """
SELECT DISTINCT make_timestamp(ts * 1000) AS start_time,
  CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
  CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
  CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
  CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
  CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday
FROM activity_log WHERE ts IS NOT NULL
"""


def time_per_play(spark: SparkSession, root: str) -> DataFrame:
    """Lake time table: one row per play, time as text, Sunday = 1."""
    prepare(spark)
    return star.time_per_play(star.plays_of(tables.activity_log(spark, root)))


TIME_PER_PLAY_SQL = """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') AS start_time,
  CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
  CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
  CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
  CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
  CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
"""


def time_per_fact(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled-refresh time table: one row per hashed fact row."""
    prepare(spark)
    log = tables.activity_log(spark, root)
    fact = star.songplays_hashed(star.plays_of(log), tables.song_catalog(spark, root))
    return star.time_per_fact(fact)


# First-wins songs (first eligible record by file path) and last-wins artists
# (last eligible record by file path), as SQL common table expressions.
CATALOG_DIMENSIONS_CTE = """
first_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, year, CAST(duration AS FLOAT) AS duration,
           row_number() OVER (PARTITION BY song_id
                              ORDER BY file_path, title, artist_id, year NULLS FIRST, CAST(duration AS FLOAT) NULLS FIRST) AS rn
    FROM song_catalog
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL)
  WHERE rn = 1),
last_artists AS (
  SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           CAST(artist_latitude AS DECIMAL(18,10)) AS latitude,
           CAST(artist_longitude AS DECIMAL(18,10)) AS longitude,
           row_number() OVER (PARTITION BY artist_id
                              ORDER BY file_path DESC, artist_name DESC, artist_location DESC,
                                       artist_latitude DESC, artist_longitude DESC) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
  WHERE rn = 1),
song_lookup AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM first_songs s JOIN last_artists a USING (artist_id)
  GROUP BY s.title, a.name, s.duration)
"""

SONGS_FIRST_WINS_SQL = "WITH " + CATALOG_DIMENSIONS_CTE + " SELECT * FROM first_songs"
ARTISTS_LAST_WINS_SQL = "WITH " + CATALOG_DIMENSIONS_CTE + " SELECT * FROM last_artists"
CATALOG_SONG_ARTIST_JOIN_SQL = (
    "WITH " + CATALOG_DIMENSIONS_CTE
    + " SELECT s.song_id, s.title, s.duration, s.artist_id, a.name"
    " FROM first_songs s JOIN last_artists a USING (artist_id)"
)
