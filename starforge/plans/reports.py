"""Listening reports over the activity log and the song catalogue.

Each report takes ``(spark, root)``, where ``root`` is a data folder holding
the landed tables (see :mod:`starforge.sources.tables`), and returns a lazy
DataFrame. Counts over plays are pre-aggregated on their grouping keys before
any join, so a hot listener or a hot song is combined map-side instead of
crossing the shuffle row by row. ``*_SQL`` constants state the same results
in portable SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import text_form
from starforge.functions.timeparts import epoch_ms_to_date, epoch_ms_to_timestamp
from starforge.operators.windows import previous_value
from starforge.plans import star
from starforge.session import prepare
from starforge.sources import tables


def _uid() -> F.Column:
    """Non-empty user id text, else null."""
    return F.when(F.col("userId") != "", F.col("userId"))


def _matched_play_counts(spark: SparkSession, root: str, extra: list[str]) -> DataFrame:
    """Plays pre-aggregated on (song, artist, length, *extra) and matched to the
    catalogue as in :func:`star.play_song_lookup`."""
    log = tables.activity_log(spark, root)
    catalog = tables.song_catalog(spark, root, position=True)
    plays = star.plays_of(log).withColumn("_uid", _uid())
    counts = plays.groupBy("song", "artist", "length", *extra).agg(
        F.count(F.lit(1)).alias("n")
    )
    lookup = star.song_lookup_table(
        star.songs_first_wins(catalog), star.artists_last_wins(catalog)
    )
    return star.attach_song(counts, lookup).where(F.col("song_id").isNotNull())


def top_songs_by_plays(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` catalogue songs with the most matched plays; ties by song id.
    A play matches on the song's exact title and its artist's exact name, so
    the played texts are the dimension's title and artist name."""
    prepare(spark)
    per_song = (
        _matched_play_counts(spark, root, [])
        .groupBy("song_id")
        .agg(
            F.sum("n").alias("n_plays"),
            F.first("song").alias("title"),
            F.first("artist").alias("artist_name"),
        )
    )
    top = per_song.orderBy(F.desc("n_plays"), F.asc("song_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_plays"), F.asc("song_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "song_id", "title", "artist_name", "n_plays")


def _top_songs_sql() -> str:
    from starforge.plans.dimensions import CATALOG_DIMENSIONS_CTE

    return "WITH " + CATALOG_DIMENSIONS_CTE + """,
m AS (SELECT l.song_id, l.artist_id FROM activity_log p JOIN song_lookup l
        ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS FLOAT)
      WHERE p.page = 'NextSong'),
c AS (SELECT song_id, count(*) AS n_plays FROM m GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY c.n_plays DESC, c.song_id) AS INTEGER) AS rank,
       c.song_id, s.title, a.name AS artist_name, c.n_plays
FROM c JOIN first_songs s USING (song_id) JOIN last_artists a ON a.artist_id = s.artist_id
ORDER BY c.n_plays DESC, c.song_id LIMIT 20
"""


TOP_SONGS_BY_PLAYS_SQL = _top_songs_sql()


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners by UTC hour of day and plan level."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("ts").isNotNull())
    per_user = plays.groupBy(
        F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level", _uid().alias("uid")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour", "level").agg(
        F.sum("n").alias("n_plays"), F.count("uid").alias("n_users")
    )


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level,
       count(*) AS n_plays, count(DISTINCT nullif(userId, '')) AS n_users
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: events, plays, active users and paying users."""
    prepare(spark)
    log = tables.activity_log(spark, root).where(F.col("ts").isNotNull())
    per_user = log.groupBy(epoch_ms_to_date("ts").alias("day"), _uid().alias("uid")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("page") == "NextSong").alias("p"),
        F.max((F.col("level") == "paid").cast("int")).alias("paid"),
    )
    return per_user.groupBy("day").agg(
        F.sum("n").alias("n_events"),
        F.sum("p").alias("n_plays"),
        F.count("uid").alias("n_users"),
        F.count_if(F.col("uid").isNotNull() & (F.col("paid") == 1)).alias("n_paid_users"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       count(DISTINCT nullif(userId, '')) AS n_users,
       count(DISTINCT nullif(userId, '')) FILTER (WHERE level = 'paid') AS n_paid_users
FROM activity_log WHERE ts IS NOT NULL GROUP BY ALL
"""


def user_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session id: user, span, events, plays and distinct songs."""
    prepare(spark)
    log = tables.activity_log(spark, root).where(
        F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
    )
    is_play = F.col("page") == "NextSong"
    pair = F.when(
        is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(),
        F.struct("song", "artist"),
    )
    per_pair = log.groupBy("sessionId", pair.alias("pair")).agg(
        F.max(_uid()).alias("uid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_play).alias("p"),
    )
    s = per_pair.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("uid").alias("user_id"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n_events"),
        F.sum("p").alias("n_plays"),
        F.count("pair").alias("n_songs"),
    )
    return s.select(
        "session_id",
        "user_id",
        "first_ts",
        "last_ts",
        ((F.col("last_ts") - F.col("first_ts")) / 1000.0).alias("duration_s"),
        "n_events",
        "n_plays",
        "n_songs",
    )


USER_SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, max(nullif(userId, '')) AS user_id,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_s, count(*) AS n_events,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL
                            AND artist IS NOT NULL THEN (song, artist) END) AS n_songs
FROM activity_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL GROUP BY sessionId
"""


def unmatched_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Played (song, artist) pairs with no exact catalogue match, with the
    first reason that holds: ``length`` (title and artist match, duration
    does not), ``text_form`` (they match after NFC, lower-casing and
    trimming), ``artist`` (only the title matches) or ``absent``."""
    prepare(spark)
    log = tables.activity_log(spark, root)
    catalog = tables.song_catalog(spark, root)
    counts = (
        star.plays_of(log)
        .where(F.col("song").isNotNull())
        .groupBy("song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    exact = catalog.select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.col("duration").alias("_d")
    ).distinct()
    unmatched = (
        counts.join(
            exact,
            (counts["song"] == exact["_t"])
            & (counts["artist"] == exact["_a"])
            & (counts["length"] == exact["_d"]),
            "left_anti",
        )
        .groupBy("song", "artist")
        .agg(F.sum("n").alias("n_plays"))
    )
    title_artist = catalog.select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.lit(True).alias("_ta")
    ).distinct()
    titles = catalog.select(F.col("title").alias("_t2"), F.lit(True).alias("_tt")).distinct()
    forms = (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name")
        .distinct()
        .select(
            text_form("title").alias("_ft"),
            text_form("artist_name").alias("_fa"),
            F.lit(True).alias("_ff"),
        )
        .distinct()
    )
    u = unmatched.withColumn("_us", text_form("song")).withColumn("_ua", text_form("artist"))
    j = (
        u.join(title_artist, (u["song"] == title_artist["_t"]) & (u["artist"] == title_artist["_a"]), "left")
        .join(forms, (F.col("_us") == forms["_ft"]) & (F.col("_ua") == forms["_fa"]), "left")
        .join(titles, F.col("song") == titles["_t2"], "left")
    )
    reason = (
        F.when(F.col("_ta"), F.lit("length"))
        .when(F.col("_ff"), F.lit("text_form"))
        .when(F.col("_tt"), F.lit("artist"))
        .otherwise(F.lit("absent"))
    )
    return j.select("song", "artist", "n_plays", reason.alias("reason"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file date: rows, rows whose event day is before the file's day,
    and the largest delay in whole days."""
    prepare(spark)
    log = tables.activity_log(spark, root)
    name = F.element_at(F.split("file_path", "/"), -1)
    file_date = F.to_date(F.substring(name, 1, 10), "yyyy-MM-dd")
    d = log.select(file_date.alias("file_date"), epoch_ms_to_date("ts").alias("ev"))
    late = F.col("ev").isNotNull() & (F.col("ev") < F.col("file_date"))
    return d.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.datediff("file_date", "ev"))).cast("int").alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT CAST(substr(regexp_extract(file_path, '[^/]*$'), 1, 10) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS ev
  FROM activity_log)
SELECT file_date, count(*) AS n_rows,
       count(*) FILTER (WHERE ev < file_date) AS n_late,
       CAST(max(CASE WHEN ev < file_date THEN date_diff('day', ev, file_date) END) AS INTEGER)
         AS max_delay_days
FROM d GROUP BY file_date
"""

PLAN_PAGES = {
    "n_upgrade": "Submit Upgrade",
    "n_downgrade": "Submit Downgrade",
    "n_cancel": "Cancellation Confirmation",
}


def plan_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct users who upgraded, downgraded or cancelled."""
    prepare(spark)
    log = tables.activity_log(spark, root)
    rows = log.where(
        F.col("ts").isNotNull()
        & (F.col("userId") != "")
        & F.col("page").isin(*PLAN_PAGES.values())
    ).select(epoch_ms_to_date("ts").alias("day"), "page", "userId").distinct()
    return rows.groupBy("day").agg(
        *[F.count_if(F.col("page") == p).alias(n) for n, p in PLAN_PAGES.items()]
    )


PLAN_CHANGE_EVENTS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(DISTINCT userId) FILTER (WHERE page = 'Submit Upgrade') AS n_upgrade,
       count(DISTINCT userId) FILTER (WHERE page = 'Submit Downgrade') AS n_downgrade,
       count(DISTINCT userId) FILTER (WHERE page = 'Cancellation Confirmation') AS n_cancel
FROM activity_log
WHERE ts IS NOT NULL AND userId <> ''
  AND page IN ('Submit Upgrade', 'Submit Downgrade', 'Cancellation Confirmation')
GROUP BY ALL
"""


def user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first event and every event whose level differs from the
    user's previous event's level (by ts, then file, session, position)."""
    prepare(spark)
    log = tables.activity_log(spark, root).where(
        (F.col("userId") != "") & F.col("ts").isNotNull() & F.col("level").isNotNull()
    )
    order = [F.col("ts"), F.col("file_path"), F.col("sessionId"), F.col("itemInSession")]
    with_prev = previous_value(
        log.select("userId", "ts", "file_path", "sessionId", "itemInSession", "level"),
        ["userId"],
        F.floor(F.col("ts") / 60000),
        order,
        "level",
        "from_level",
    )
    return with_prev.where(
        F.col("from_level").isNull() | (F.col("from_level") != F.col("level"))
    ).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        "from_level",
        F.col("level").alias("to_level"),
    )


USER_LEVEL_CHANGES_SQL = """
WITH e AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId
                          ORDER BY ts, file_path, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS prev
  FROM activity_log
  WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL)
SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at,
       prev AS from_level, level AS to_level
FROM e WHERE prev IS NULL OR prev <> level
"""


def artist_listener_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue artist with a matched play: plays, listeners and songs."""
    prepare(spark)
    catalog = tables.song_catalog(spark, root, position=True)
    m = _matched_play_counts(spark, root, ["_uid"])
    per = m.groupBy("artist_id").agg(
        F.sum("n").alias("n_plays"),
        F.countDistinct("_uid").alias("n_listeners"),
        F.countDistinct("song_id").alias("n_songs"),
    )
    names = star.artists_last_wins(catalog).select("artist_id", "name")
    return per.join(names, "artist_id", "left").select(
        "artist_id", "name", "n_plays", "n_listeners", "n_songs"
    )


def _artist_reach_sql() -> str:
    from starforge.plans.dimensions import CATALOG_DIMENSIONS_CTE

    return "WITH " + CATALOG_DIMENSIONS_CTE + """,
m AS (SELECT l.song_id, l.artist_id, nullif(p.userId, '') AS uid FROM activity_log p JOIN song_lookup l
        ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS FLOAT)
      WHERE p.page = 'NextSong')
SELECT m.artist_id, a.name, count(*) AS n_plays, count(DISTINCT m.uid) AS n_listeners,
       count(DISTINCT m.song_id) AS n_songs
FROM m JOIN last_artists a USING (artist_id) GROUP BY m.artist_id, a.name
"""


ARTIST_LISTENER_REACH_SQL = _artist_reach_sql()


def session_user_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per session with anonymous events: their number, the identified users
    in the session, and the user when exactly one is identified."""
    prepare(spark)
    log = tables.activity_log(spark, root).where(F.col("sessionId").isNotNull())
    anon = F.col("userId").isNull() | (F.col("userId") == "")
    per = log.groupBy("sessionId", _uid().alias("uid")).agg(F.count_if(anon).alias("a"))
    s = per.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.sum("a").alias("n_anonymous"),
        F.count("uid").alias("n_identified_users"),
        F.max("uid").alias("_one"),
    )
    return s.where(F.col("n_anonymous") > 0).select(
        "session_id",
        "n_anonymous",
        "n_identified_users",
        F.when(F.col("n_identified_users") == 1, F.col("_one")).alias("user_id"),
    )


SESSION_USER_ATTRIBUTION_SQL = """
SELECT sessionId AS session_id,
       count(*) FILTER (WHERE userId IS NULL OR userId = '') AS n_anonymous,
       count(DISTINCT nullif(userId, '')) AS n_identified_users,
       CASE WHEN count(DISTINCT nullif(userId, '')) = 1 THEN max(nullif(userId, '')) END AS user_id
FROM activity_log WHERE sessionId IS NOT NULL GROUP BY sessionId
HAVING count(*) FILTER (WHERE userId IS NULL OR userId = '') > 0
"""


def plays_by_calendar_week(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per (calendar year, ISO week), with first and last day."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("ts").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    per = plays.groupBy(
        F.year(t).alias("year"), F.weekofyear(t).alias("week"), F.to_date(t).alias("d"), _uid().alias("uid")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("year", "week").agg(
        F.sum("n").alias("n_plays"),
        F.countDistinct("uid").alias("n_users"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )


PLAYS_BY_CALENDAR_WEEK_SQL = """
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
       count(*) AS n_plays, count(DISTINCT nullif(userId, '')) AS n_users,
       min(CAST(make_timestamp(ts * 1000) AS DATE)) AS first_day,
       max(CAST(make_timestamp(ts * 1000) AS DATE)) AS last_day
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY ALL
"""


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows delivered more than once (all 19 columns equal), with copies."""
    prepare(spark)
    log = tables.activity_log(spark, root)
    g = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return g.where(F.col("n_copies") > 1).select(
        "file_path", "sessionId", "itemInSession", "ts", "page", "userId", "n_copies"
    )


DUPLICATE_EVENT_ROWS_SQL = """
SELECT file_path, sessionId, itemInSession, ts, page, userId, count(*) AS n_copies
FROM activity_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level,
         location, method, page, registration, sessionId, song, status, ts,
         userAgent, userId, file_path
HAVING count(*) > 1
"""


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON data file of the landing area with the rows it yielded,
    empty files included; kind from the top folder."""
    from starforge.sources.files import file_manifest as manifest

    prepare(spark)
    listing = tables.load(spark, root, "landing_files").where(F.col("file_path").endswith(".json"))
    rows = (
        tables.load(spark, root, "song_catalog").where(F.col("file_path").startswith("song_data/"))
        .select("file_path")
        .unionByName(
            tables.load(spark, root, "activity_log").where(F.col("file_path").startswith("log_data/"))
            .select("file_path")
        )
        .unionByName(
            tables.load(spark, root, "raw_log_lines").where(F.col("file_path").startswith("incoming/"))
            .select("file_path")
        )
    )
    top = F.split("file_path", "/")[0]
    kind = (
        F.when(top == "song_data", F.lit("song"))
        .when(top == "log_data", F.lit("log"))
        .when(top == "incoming", F.lit("incoming"))
    )
    return manifest(listing, rows).select("file_path", kind.alias("kind"), "n_rows")


FILE_MANIFEST_SQL = """
WITH r AS (
  SELECT file_path FROM song_catalog WHERE file_path LIKE 'song_data/%'
  UNION ALL SELECT file_path FROM activity_log WHERE file_path LIKE 'log_data/%'
  UNION ALL SELECT file_path FROM raw_log_lines WHERE file_path LIKE 'incoming/%'),
c AS (SELECT file_path, count(*) AS n FROM r GROUP BY file_path)
SELECT f.file_path,
       CASE split_part(f.file_path, '/', 1) WHEN 'song_data' THEN 'song'
            WHEN 'log_data' THEN 'log' WHEN 'incoming' THEN 'incoming' END AS kind,
       coalesce(c.n, 0) AS n_rows
FROM landing_files f LEFT JOIN c USING (file_path)
WHERE f.file_path LIKE '%.json'
"""


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: days with a play, and the longest run of consecutive UTC
    days with a play (with its first and last day; the latest run on ties).
    Plays are first reduced to distinct (user, day) pairs, so the per-user
    window runs over at most one row per day of the log's span."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(
        F.col("ts").isNotNull() & (F.col("userId") != "")
    )
    days = plays.select(F.col("userId").alias("user_id"), epoch_ms_to_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = (
        days.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
        .groupBy("user_id", "_run")
        .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    best = runs.groupBy("user_id").agg(
        F.sum("n").alias("n_days"),
        F.max_by(F.struct("n", "first_day", "last_day"), F.struct("n", "last_day")).alias("_best"),
    )
    return best.select(
        "user_id",
        "n_days",
        F.col("_best.n").alias("longest_streak"),
        F.col("_best.first_day").alias("streak_start"),
        F.col("_best.last_day").alias("streak_end"),
    )


LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT userId AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
r AS (SELECT user_id, day,
             day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp
      FROM d),
g AS (SELECT user_id, grp, count(*) AS n, min(day) AS first_day, max(day) AS last_day
      FROM r GROUP BY user_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, last_day DESC) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS n_days
      FROM g)
SELECT user_id, CAST(n_days AS BIGINT) AS n_days, n AS longest_streak,
       first_day AS streak_start, last_day AS streak_end
FROM b WHERE rk = 1
"""
