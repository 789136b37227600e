"""Table definitions of the star schema in each load style."""

from __future__ import annotations

from pyspark.sql import types as T

from starforge.operators.tables import TableSpec
from starforge.schemas import LOG_FIELDS, SONG_FIELDS


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

TIME_SCHEMA = _schema(
    ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", I)
)

# Relational style: unique keys everywhere, dense serial fact key.
RELATIONAL = {
    "songplays": TableSpec(
        "songplays",
        _schema(
            ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
            ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
        ),
    ),
    "users": TableSpec(
        "users",
        _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
        widths={"gender": 1},
    ),
    "songs": TableSpec(
        "songs",
        _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", T.FloatType())),
    ),
    "artists": TableSpec(
        "artists",
        _schema(
            ("artist_id", S), ("name", S), ("location", S),
            ("latitude", T.DecimalType(18, 10)), ("longitude", T.DecimalType(18, 10)),
        ),
    ),
    "time": TableSpec("time", TIME_SCHEMA),
}
RELATIONAL_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
                   "artists": "artist_id", "time": "start_time"}

# Warehouse style: staging tables, fact and users distributed by user, fact
# sorted by time; NOT NULL columns per table.
WAREHOUSE = {
    "staging_events": TableSpec(
        "staging_events",
        _schema(*[(n, I if n == "userId" else t) for n, t in LOG_FIELDS], ("file_path", S)),
    ),
    "staging_songs": TableSpec("staging_songs", _schema(*SONG_FIELDS, ("file_path", S))),
    "songplays": TableSpec(
        "songplays",
        _schema(
            ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
            ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
        ),
        dist_key="user_id",
        sort_key="start_time",
    ),
    "users": TableSpec(
        "users",
        _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
        dist_key="user_id",
    ),
    "songs": TableSpec("songs", _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))),
    "artists": TableSpec(
        "artists",
        _schema(
            ("artist_id", S), ("name", S), ("location", S),
            ("latitude", T.DecimalType(15, 5)), ("longitude", T.DecimalType(15, 5)),
        ),
    ),
    "time": TableSpec("time", TIME_SCHEMA),
}
WAREHOUSE_NOT_NULL = {
    "songplays": ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "user_agent"],
    "users": ["user_id", "first_name", "last_name", "level"],
    "songs": ["song_id", "title", "artist_id"],
    "artists": ["artist_id", "name"],
    "time": ["start_time"],
}

# Scheduled-refresh style: staged numbers as numeric(18,0); declared keys
# and NOT NULL columns, neither enforced.
REFRESH_NOT_NULL = {
    "songplays": ["songplay_id", "start_time", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
REFRESH_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
                "artists": "artist_id", "time": "start_time"}
