"""Input schemas and staging widths of the song catalogue and the activity log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one activity-log JSON object, in alphabetical order; this is
# also the staging column order and the path-descriptor order.
LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_FIELD_NAMES = [name for name, _ in LOG_FIELDS]

# A log record as JSON carries it (userId as text), without file provenance.
LOG_JSON_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# The typed activity log as landed: the 18 fields plus the file each row came from.
LOG_SCHEMA = T.StructType(
    list(LOG_JSON_SCHEMA.fields) + [T.StructField("file_path", T.StringType(), True)]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Staging types of the log: userId becomes an integer.
LOG_STAGING_TYPES = dict(LOG_FIELDS, userId=T.IntegerType())

# One song record, the ten fields of a song file.
SONG_FIELDS = [
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
    ("num_songs", T.IntegerType()),
]
SONG_JSON_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])
SONG_SCHEMA = T.StructType(
    list(SONG_JSON_SCHEMA.fields) + [T.StructField("file_path", T.StringType(), True)]
)
SONG_COLUMNS = [f.name for f in SONG_SCHEMA.fields]

# Text width of warehouse staging columns, in UTF-8 bytes: method is varchar(4),
# every other text column varchar(256).
DEFAULT_TEXT_WIDTH = 256
LOG_WIDTHS = {
    name: (4 if name == "method" else DEFAULT_TEXT_WIDTH)
    for name, t in LOG_FIELDS
    if isinstance(t, T.StringType)
}
SONG_WIDTHS = {
    name: DEFAULT_TEXT_WIDTH for name, t in SONG_FIELDS if isinstance(t, T.StringType)
}

# Page value of a song play.
PLAY_PAGE = "NextSong"
