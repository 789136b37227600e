"""Shared test helpers: small frames and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from starforge.schemas import LOG_SCHEMA, SONG_SCHEMA


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(a, b):
    return sorted((tuple(norm(x) for x in r) for r in a), key=repr) == sorted(
        (tuple(norm(x) for x in r) for r in b), key=repr
    )


def log_frame(spark, records):
    """A typed log frame from dicts; absent fields are null."""
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], LOG_SCHEMA)


def song_frame(spark, records, position=False):
    names = SONG_SCHEMA.fieldNames()
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], SONG_SCHEMA)
    return df


def play(**kw):
    """A logged-in play by user 42; keyword arguments override fields."""
    base = {
        "artist": "Harbour Trio", "auth": "Logged In", "firstName": "Robin", "gender": "F",
        "itemInSession": 0, "lastName": "Vale", "length": 201.73016, "level": "free",
        "location": "Northport", "method": "PUT", "page": "NextSong",
        "registration": 1540000000000.0, "sessionId": 7, "song": "Low Tide", "status": 200,
        "ts": 1546214400796, "userAgent": "agent/1", "userId": "42",
        "file_path": "log_data/2018/12/2018-12-31-events-00.json",
    }
    base.update(kw)
    return base


def song(**kw):
    base = {
        "song_id": "SO00000001", "title": "Low Tide", "artist_id": "AR00000001",
        "artist_name": "Harbour Trio", "artist_location": "", "artist_latitude": None,
        "artist_longitude": None, "duration": 201.73016, "year": 0, "num_songs": 1,
        "file_path": "song_data/A/A/A/TRAAA00000001.json",
    }
    base.update(kw)
    return base


INT = T.IntegerType()
