"""Star-schema builders: the fact ``songplays`` and the dimensions ``users``,
``songs``, ``artists`` and ``time``, each in the variants the four load
styles produce.

``log`` is the typed activity log (see :mod:`starforge.schemas`), ``plays``
its song-play rows, ``catalog`` the song records. The load styles differ in
grain, weekday convention, song matching and keys:

- relational: first-seen songs, last-seen artists, merged users, one fact row
  per play with a dense serial key;
- warehouse: distinct rows, plays inner-joined on title and artist, the
  artist's location in the fact;
- lake: distinct rows, plays chained to songs, artists and time separately;
- scheduled refresh: distinct rows, every play left-joined on whole-second
  duration, an MD5 key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starforge.functions.decimals import round_decimal, whole_part
from starforge.functions.keys import hash_key, serial_key, unique_key
from starforge.functions.text import blank_to_null, text_to_int
from starforge.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_text,
    epoch_ms_to_timestamp,
    weekday_number,
)
from starforge.operators.aggregates import distinct_rows
from starforge.operators.clean import filter_not_null, filter_plays
from starforge.operators.joins import anti_not_in
from starforge.operators.merge import first_per_key, last_per_key, upsert_columns

# Arrival order of log rows: file, then event time, session and position.
LOG_ARRIVAL = ["file_path", "ts", "sessionId", "itemInSession"]
# Rows equal in arrival order but different in content are ordered by their
# other fields, so keys never depend on how rows were partitioned.
LOG_TIEBREAK = [
    "artist", "auth", "firstName", "gender", "lastName", "length", "level", "location",
    "method", "page", "registration", "song", "status", "userAgent", "userId",
]

SONG_COLS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_RENAME = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}
USER_RENAME = {
    "firstName": "first_name",
    "lastName": "last_name",
    "gender": "gender",
    "level": "level",
}
TIME_COLS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
FACT_COLS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


def plays_of(log: DataFrame) -> DataFrame:
    """Song-play events: page exactly ``NextSong``."""
    return filter_plays(log)


def _catalog_order(catalog: DataFrame) -> list:
    """Arrival order of catalogue records: file arrival time when known, file
    path, then position within the file when known."""
    order = [F.col("modified_at")] if "modified_at" in catalog.columns else []
    order.append(F.col("file_path"))
    if "_pos" in catalog.columns:
        order.append(F.col("_pos"))
    return order


# ----------------------------------------------------------------- songs


def songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct five-column song rows; a song id with two years gives two rows."""
    return distinct_rows(catalog, SONG_COLS)


def songs_first_wins(catalog: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One row per ``song_id``: the first eligible record in arrival order
    (file path, then position in the file); records with a null id, title or
    artist id are not eligible. Ids already in ``target`` keep their row.
    ``duration`` is a 4-byte float."""
    eligible = catalog.where(
        F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("artist_id").isNotNull()
    )
    cols = eligible.select(
        *SONG_COLS[:-1],
        F.col("duration").cast("float").alias("duration"),
        *_catalog_order(catalog),
    )
    order = [*_catalog_order(catalog), "title", "artist_id", "year", "duration"]
    first = first_per_key(cols, ["song_id"], order).select(*SONG_COLS)
    if target is None:
        return first
    return target.select(*SONG_COLS).unionByName(
        first.join(target.select("song_id"), "song_id", "left_anti")
    )


# --------------------------------------------------------------- artists


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct renamed artist rows; an id repeats when its details differ."""
    return distinct_rows(
        catalog.select(*[F.col(s).alias(t) for s, t in ARTIST_RENAME.items()])
    )


def artists_not_null(catalog: DataFrame) -> DataFrame:
    """Warehouse artists: blank text to null, null ids dropped, distinct rows,
    coordinates then fitted to ``decimal(15,5)`` rounding half away from zero."""
    staged = catalog.select(
        *[
            (blank_to_null(s) if s in ("artist_id", "artist_name", "artist_location") else F.col(s)).alias(t)
            for s, t in ARTIST_RENAME.items()
        ]
    )
    return distinct_rows(filter_not_null(staged, ["artist_id"])).select(
        "artist_id",
        "name",
        "location",
        round_decimal("latitude", 15, 5).alias("latitude"),
        round_decimal("longitude", 15, 5).alias("longitude"),
    )


def artists_last_wins(catalog: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One row per ``artist_id``: every column from the last eligible record in
    arrival order, nulls included; records with a null id or name are not
    eligible. Coordinates as ``decimal(18,10)``, mapped by name."""
    eligible = filter_not_null(catalog, ["artist_id", "artist_name"])
    dec = DecimalType(18, 10)
    rows = eligible.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast(dec).alias("latitude"),
        F.col("artist_longitude").cast(dec).alias("longitude"),
        *_catalog_order(catalog),
    )
    order = [*_catalog_order(catalog), "name", "location", "latitude", "longitude"]
    cols = ["artist_id", "name", "location", "latitude", "longitude"]
    if target is None:
        return last_per_key(rows, ["artist_id"], order).select(*cols)
    return upsert_columns(target.select(*cols), rows, ["artist_id"], cols[1:], order)


# ----------------------------------------------------------------- users


def users_latest(plays: DataFrame) -> DataFrame:
    """Per ``userId`` text, every attribute from the latest play by event time;
    ties go to the later file, session and position."""
    rows = plays.select(
        F.col("userId").alias("user_id"),
        *[F.col(s).alias(t) for s, t in USER_RENAME.items()],
        *LOG_ARRIVAL,
    )
    order = ["ts", "file_path", "sessionId", "itemInSession", "level", "last_name", "first_name", "gender"]
    return last_per_key(rows, ["user_id"], order).select(
        "user_id", "first_name", "last_name", "gender", "level"
    )


def user_batch(plays: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Plays that can update the users dimension: a whole-number user id and
    non-null names and level, with their arrival-order columns."""
    order = order or LOG_ARRIVAL
    return plays.where(
        text_to_int("userId").isNotNull()
        & F.col("firstName").isNotNull()
        & F.col("lastName").isNotNull()
        & F.col("level").isNotNull()
    ).select(
        text_to_int("userId").alias("user_id"),
        *[F.col(s).alias(t) for s, t in USER_RENAME.items()],
        *order,
    )


def users_upsert(target: DataFrame, plays: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Merge users: stored names and gender stay; a new user takes them from
    their first play; ``level`` comes from the user's last play in arrival
    ``order`` (default: file path, ts, session, position)."""
    order = order or LOG_ARRIVAL
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    t = target.select(F.col("user_id").cast("int").alias("user_id"), *cols[1:])
    return upsert_columns(t, user_batch(plays, order), ["user_id"], ["level"], order)


def users_new(target: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per play whose user id is NOT IN the target (SQL null semantics)."""
    batch = plays.select(
        text_to_int("userId").alias("user_id"),
        *[F.col(s).alias(t) for s, t in USER_RENAME.items()],
    )
    return anti_not_in(batch, target, "user_id")


def users_distinct(plays: DataFrame) -> DataFrame:
    """Distinct user rows of plays, including level: a user who changed plan repeats."""
    return distinct_rows(
        plays.select(
            text_to_int("userId").alias("user_id"),
            *[F.col(s).alias(t) for s, t in USER_RENAME.items()],
        )
    )


# ------------------------------------------------------------------ time


def _time_row(start, weekday: str) -> list:
    parts = calendar_parts(start)
    return [parts[k].alias(k) for k in ("hour", "day", "week", "month", "year")] + [
        weekday_number(start, weekday).alias("weekday")
    ]


def time_distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play time in milliseconds; Monday is weekday 0."""
    st = plays.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_timestamp("ts").alias("start_time")
    ).distinct()
    return st.select("start_time", *_time_row(F.col("start_time"), "monday0"))


def time_distinct_events(log: DataFrame) -> DataFrame:
    """One row per distinct non-null event time of any page; Sunday is 0."""
    st = log.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_timestamp("ts").alias("start_time")
    ).distinct()
    return st.select("start_time", *_time_row(F.col("start_time"), "sunday0"))


def time_per_play(plays: DataFrame) -> DataFrame:
    """One row per play, time as ``yyyy-MM-dd HH:mm:ss`` text, duplicates kept;
    Sunday is weekday 1."""
    p = plays.where(F.col("ts").isNotNull())
    ts = epoch_ms_to_timestamp("ts")
    return p.select(epoch_ms_to_text("ts").alias("start_time"), *_time_row(ts, "sunday1"))


def time_per_fact(songplays: DataFrame) -> DataFrame:
    """One row per fact row with a start time, duplicates kept; month and
    weekday (Sunday 0) stored as digit text."""
    f = songplays.where(F.col("start_time").isNotNull())
    row = _time_row(F.col("start_time"), "sunday0")
    return f.select(
        "start_time",
        *[c if name not in ("month", "weekday") else c.cast("string").alias(name)
          for name, c in zip(["hour", "day", "week", "month", "year", "weekday"], row)],
    )


# ---------------------------------------------------------- song matching


def song_lookup_table(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per (title, artist name, 4-byte duration) of the searchable
    catalogue, carrying the smallest matching ``song_id`` and its artist."""
    cat = songs.join(artists.select("artist_id", "name"), "artist_id")
    return cat.groupBy(
        F.col("title").alias("_m_title"),
        F.col("name").alias("_m_name"),
        F.col("duration").cast("float").alias("_m_dur"),
    ).agg(
        F.min("song_id").alias("song_id"),
        F.min_by("artist_id", "song_id").alias("artist_id"),
    )


def attach_song(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join plays to :func:`song_lookup_table` on exact title, artist name
    and duration as 4-byte floats: one match or nulls, never a fan-out."""
    return plays.join(
        lookup,
        (plays["song"] == lookup["_m_title"])
        & (plays["artist"] == lookup["_m_name"])
        & (plays["length"].cast("float") == lookup["_m_dur"]),
        "left",
    ).drop("_m_title", "_m_name", "_m_dur")


def play_song_lookup(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each distinct played (song, artist, length) with its catalogue match."""
    keys = plays.select("song", "artist", "length").distinct()
    return attach_song(keys, song_lookup_table(songs, artists)).select(
        "song", "artist", "length", "song_id", "artist_id"
    )


# ------------------------------------------------------------------ facts


def accepted_plays(plays: DataFrame) -> DataFrame:
    """Plays the relational fact accepts: non-null time and a whole-number user id."""
    return plays.where(F.col("ts").isNotNull() & text_to_int("userId").isNotNull())


def rejected_plays(plays: DataFrame) -> DataFrame:
    """Plays the relational fact rejects, with the reason."""
    return plays.where(F.col("ts").isNull() | text_to_int("userId").isNull()).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("null_ts")).otherwise(F.lit("user_id_not_integer")),
    )


def songplays_lookup(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    start: int = 1,
    arrival_group: list[str] | None = None,
) -> DataFrame:
    """Relational fact: exactly one row per accepted play, matched against the
    finished dimensions, with dense ids from ``start`` in arrival order
    (``arrival_group`` columns, default the file path, then ts, session and
    position)."""
    return songplays_keyed(plays, song_lookup_table(songs, artists), start, arrival_group)


def songplays_keyed(
    plays: DataFrame, lookup: DataFrame, start: int = 1, arrival_group: list[str] | None = None
) -> DataFrame:
    """:func:`songplays_lookup` with a finished :func:`song_lookup_table`."""
    group = arrival_group or ["file_path"]
    keyed = serial_key(
        accepted_plays(plays),
        group,
        F.floor(F.col("ts") / 60000),
        [F.col(c) for c in ["ts", "sessionId", "itemInSession", *LOG_TIEBREAK]],
        start=start,
    )
    # only now, as fewer columns are left to shuffle; a play has one match at most
    return attach_song(keyed, lookup).select(
        "songplay_id",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        text_to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_matched(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warehouse fact: plays inner-joined to catalogue rows on title and artist
    name (no duration test), repeats multiplying; the artist's location."""
    c = catalog.select(
        F.col("title").alias("_c_title"),
        F.col("artist_name").alias("_c_artist"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("artist_location").alias("_c_location"),
    )
    j = plays.join(
        c, (plays["song"] == c["_c_title"]) & (plays["artist"] == c["_c_artist"]), "inner"
    )
    return j.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        text_to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("_c_location").alias("location"),
        F.col("userAgent").alias("user_agent"),
    )


def songplays_chained(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame
) -> DataFrame:
    """Lake fact: plays joined to songs on title, to artists on name and to
    time rows on the time text, each independently, so repeats on any side
    multiply; song and artist are not tied to each other. The time side is
    first reduced to (text, year, month, copies) so that a busy second is one
    join row, then expanded back to its copies."""
    s = songs.select(F.col("title").alias("_s_title"), "song_id")
    a = artists.select(F.col("name").alias("_a_name"), "artist_id")
    t = time.groupBy(F.col("start_time").alias("_t_start"), "year", "month").agg(
        F.count(F.lit(1)).alias("_t_n")
    )
    p = plays.select(
        epoch_ms_to_text("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
    )
    j = (
        p.join(s, p["song"] == s["_s_title"])
        .join(a, F.col("artist") == a["_a_name"])
        .join(t, F.col("start_time") == t["_t_start"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_t_n"))))
    )
    return j.select(
        unique_key().alias("songplay_id"),
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
        "year",
        "month",
    )


def songplays_hashed(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scheduled-refresh fact: every play left-joined to catalogue rows on
    title, artist name and whole-second duration, so unmatched plays stay with
    null ids and several matches fan out; keyed by an MD5 of session and
    second-resolution start time."""
    c = catalog.select(
        F.col("title").alias("_c_title"),
        F.col("artist_name").alias("_c_artist"),
        whole_part("duration").alias("_c_secs"),
        "song_id",
        "artist_id",
    )
    p = plays.withColumn("_p_secs", whole_part("length"))
    j = p.join(
        c,
        (p["song"] == c["_c_title"])
        & (p["artist"] == c["_c_artist"])
        & (p["_p_secs"] == c["_c_secs"]),
        "left",
    )
    start = epoch_ms_to_second("ts")
    return j.select(
        hash_key(F.col("sessionId"), start).alias("songplay_id"),
        start.alias("start_time"),
        text_to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def find_song(songs: DataFrame, artists: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Look up one (title, artist name, duration) in the searchable catalogue:
    ``(song_id, artist_id)`` rows whose values equal all three, the duration
    compared as a 4-byte float on both sides."""
    cat = songs.join(artists.select("artist_id", "name"), "artist_id")
    return cat.where(
        (F.col("title") == F.lit(title))
        & (F.col("name") == F.lit(name))
        & (F.col("duration").cast("float") == F.lit(duration).cast("float"))
    ).select("song_id", "artist_id")
