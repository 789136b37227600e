"""The scheduled refresh: a repeatable full reload of staging, fact and
dimensions by truncate-and-insert, then a quality gate; plus the one-month
backfill, the append/replace fact loads and the constraint reports over the
refreshed star.

Its tables declare keys and NOT NULL columns that nothing enforces, so the
reports here show where they do not hold.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.decimals import truncate_decimal
from starforge.functions.text import text_to_int
from starforge.functions.timeparts import timestamp_text
from starforge.operators.aggregates import null_counts
from starforge.operators.quality import (
    check_database,
    check_foreign_key,
    check_width,
    checks_from_table,
    raise_on_failure,
)
from starforge.operators.tables import (
    TableSpec,
    create_tables,
    load_append,
    load_replace,
    read_table,
    reset_database,
)
from starforge.plans import star
from starforge.plans.specs import REFRESH_KEYS, REFRESH_NOT_NULL
from starforge.schemas import LOG_WIDTHS, SONG_WIDTHS
from starforge.session import prepare, scratch_path, stored
from starforge.sources import tables
from starforge.sources.files import render_interval, scan_parquet

DEC0 = T.DecimalType(18, 0)
S, I, TS = T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _spec(name: str, *cols) -> TableSpec:
    return TableSpec(name, T.StructType([T.StructField(n, t) for n, t in cols]))


FACT_SPEC = _spec(
    "songplays", ("songplay_id", S), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
)
REFRESH_SPECS = {
    "staging_events": _spec(
        "staging_events", ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", I), ("lastName", S), ("length", DEC0), ("level", S), ("location", S),
        ("method", S), ("page", S), ("registration", DEC0), ("sessionId", I), ("song", S),
        ("status", I), ("ts", T.LongType()), ("userAgent", S), ("userId", I),
    ),
    "staging_songs": _spec(
        "staging_songs", ("num_songs", I), ("artist_id", S), ("artist_name", S),
        ("artist_latitude", DEC0), ("artist_longitude", DEC0), ("artist_location", S),
        ("song_id", S), ("title", S), ("duration", DEC0), ("year", I),
    ),
    "songplays": FACT_SPEC,
    "users": _spec("users", ("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    "songs": _spec("songs", ("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", DEC0)),
    "artists": _spec(
        "artists", ("artist_id", S), ("name", S), ("location", S), ("latitude", DEC0), ("longitude", DEC0)
    ),
    "time": _spec(
        "time", ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", S), ("year", I),
        ("weekday", S),
    ),
}


def stage_refresh_events(log_df: DataFrame) -> DataFrame:
    """Log rows in refresh staging types: numbers as numeric(18,0) truncated
    toward zero, user id as int."""
    return log_df.select(
        *[
            truncate_decimal(c, 18, 0).alias(c) if c in ("length", "registration")
            else text_to_int(c).alias(c) if c == "userId"
            else F.col(c)
            for c in REFRESH_SPECS["staging_events"].schema.fieldNames()
        ]
    )


def stage_refresh_songs(catalog: DataFrame) -> DataFrame:
    """Song records in refresh staging types (coordinates and duration as
    numeric(18,0) truncated toward zero)."""
    return catalog.select(
        *[
            truncate_decimal(c, 18, 0).alias(c) if c in ("artist_latitude", "artist_longitude", "duration")
            else F.col(c)
            for c in REFRESH_SPECS["staging_songs"].schema.fieldNames()
        ]
    )


def refresh_star(events: DataFrame, songs_st: DataFrame) -> dict[str, DataFrame]:
    """Fact and dimensions of the refresh from staged rows. The staged
    durations are already whole numbers, so the whole-second match equals the
    hashed fact's."""
    plays = star.plays_of(events).withColumn("userId", F.col("userId").cast("string"))
    catalog = songs_st.withColumn("duration", F.col("duration").cast("double"))
    fact = star.songplays_hashed(plays.withColumn("length", F.col("length").cast("double")), catalog)
    return {
        "songplays": fact,
        "users": star.users_distinct(plays),
        "songs": star.songs_distinct(songs_st),
        "artists": star.artists_distinct(songs_st),
        "time": star.time_per_fact(fact),
    }


def run_refresh(spark: SparkSession, catalog: DataFrame, log_df: DataFrame, database: str,
                checks_df: DataFrame, raise_failed: bool = True) -> DataFrame:
    """Create tables if absent; truncate and reload both staging tables;
    truncate and insert the fact, then the four dimensions; run every check.
    Returns ``(check_name, actual, expected, passed)``; with ``raise_failed``
    raises naming each failed check after all checks ran."""
    prepare(spark)
    create_tables(spark, database, REFRESH_SPECS.values())
    load_replace(stage_refresh_events(log_df), database, "staging_events")
    load_replace(stage_refresh_songs(catalog), database, "staging_songs")
    built = refresh_star(read_table(spark, database, "staging_events"), read_table(spark, database, "staging_songs"))
    for name in ("songplays", "users", "songs", "artists", "time"):
        load_replace(built[name].select(*REFRESH_SPECS[name].schema.fieldNames()), database, name)
    report = check_database(spark, database, checks_from_table(checks_df))
    return raise_on_failure(report) if raise_failed else report


def _fresh(spark: SparkSession, prefix: str) -> str:
    database = f"{prefix}_{uuid.uuid4().hex[:10]}"
    reset_database(spark, database, scratch_path(spark, database))
    return database


def scheduled_refresh_with_checks(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of a fresh database, then every configured check; returns
    the check report (:func:`run_refresh` with ``raise_failed=True`` is the
    gated job)."""
    prepare(spark)
    return run_refresh(
        spark, tables.song_catalog(spark, root), tables.activity_log(spark, root),
        _fresh(spark, "refresh"), tables.load(spark, root, "quality_checks"), raise_failed=False,
    )


def hashed_fact(spark: SparkSession, root: str) -> DataFrame:
    return star.songplays_hashed(
        star.plays_of(tables.activity_log(spark, root)), tables.song_catalog(spark, root)
    )


def fact_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the hashed fact twice into an empty table by column position."""
    prepare(spark)
    database = _fresh(spark, "facts")
    create_tables(spark, database, [FACT_SPEC])
    fact = stored(hashed_fact(spark, root), "hashed_fact")
    load_append(fact, database, "songplays")
    load_append(fact, database, "songplays")
    return read_table(spark, database, "songplays")


def fact_replace_load(spark: SparkSession, root: str) -> DataFrame:
    """Truncate-and-insert the hashed fact twice over a table holding earlier rows."""
    prepare(spark)
    database = _fresh(spark, "facts")
    create_tables(spark, database, [FACT_SPEC])
    fact = stored(hashed_fact(spark, root), "hashed_fact")
    load_append(fact.where(F.col("song_id").isNotNull()), database, "songplays")
    load_replace(fact, database, "songplays")
    load_replace(fact, database, "songplays")
    return read_table(spark, database, "songplays")


LOG_MONTH_TEMPLATE = "log_data/{year}/{month}/"


def backfill_month(spark: SparkSession, log_df: DataFrame, catalog: DataFrame, run_time: _dt.datetime,
                   output: str) -> DataFrame:
    """Rebuild the hashed fact of one month from the log files filed under
    that month's folder (rendered from ``run_time``), replacing only that
    month's partition of ``output``; returns that month's rows."""
    prefix = render_interval(LOG_MONTH_TEMPLATE, run_time)
    month_log = log_df.where(F.col("file_path").startswith(prefix))
    fact = star.songplays_hashed(star.plays_of(month_log), catalog)
    # the month's own folder is replaced, also by an empty result
    month = f"{output.rstrip('/')}/run_year={run_time.year}/run_month={run_time.month}"
    fact.write.mode("overwrite").parquet(month)
    return scan_parquet(spark, month, fact.schema)


def monthly_log_backfill(spark: SparkSession, root: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Backfill December 2018 (or ``run_time``'s month) into a fresh fact dataset."""
    prepare(spark)
    run_time = run_time or _dt.datetime(2018, 12, 1)
    return backfill_month(
        spark, tables.activity_log(spark, root), tables.song_catalog(spark, root), run_time,
        scratch_path(spark, "songplays_by_month"),
    )


def refresh_star_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The refresh star over the raw inputs, as DataFrames. The fact is stored,
    as the time dimension reads it too."""
    log_df, catalog = tables.activity_log(spark, root), tables.song_catalog(spark, root)
    plays = star.plays_of(log_df)
    fact = stored(star.songplays_hashed(plays, catalog), "songplays")
    return {
        "songplays": fact,
        "users": star.users_distinct(plays),
        "songs": star.songs_distinct(catalog),
        "artists": star.artists_distinct(catalog),
        "time": star.time_per_fact(fact),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per declared NOT NULL column of the refresh star."""
    prepare(spark)
    frames = refresh_star_frames(spark, root)
    return _union([null_counts(frames[t], cols, t) for t, cols in REFRESH_NOT_NULL.items()])


def _key_text(df: DataFrame, key: str) -> F.Column:
    if isinstance(df.schema[key].dataType, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(key)
    return F.col(key).cast("string")


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values of the refresh star that repeat or are null."""
    prepare(spark)
    frames = refresh_star_frames(spark, root)
    parts = []
    for t, key in REFRESH_KEYS.items():
        df = frames[t]
        g = df.groupBy(_key_text(df, key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            g.where((F.col("n_rows") > 1) | F.col("key_value").isNull()).select(
                F.lit(t).alias("table_name"), "key_value", "n_rows"
            )
        )
    return _union(parts)


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Non-null fact references with no matching dimension row, per value. The
    fact is built once, and its rows are counted per value before the joins."""
    prepare(spark)
    log_df, catalog = tables.activity_log(spark, root), tables.song_catalog(spark, root, position=True)
    fact = star.songplays_hashed(star.plays_of(log_df), catalog.drop("_pos"))
    fact = stored(fact.select("user_id", "song_id", "artist_id", "start_time"), "references")
    dims = {
        "user_id": (tables.load(spark, root, "known_users").select(F.col("user_id").cast("int")), "user_id"),
        "song_id": (star.songs_first_wins(catalog), "song_id"),
        "artist_id": (star.artists_last_wins(catalog), "artist_id"),
        "start_time": (star.time_per_fact(fact), "start_time"),
    }
    parts = []
    for ref, (parent, key) in dims.items():
        values = fact.groupBy(ref).agg(F.count(F.lit(1)).alias("n_rows"))
        orphans = check_foreign_key(values, parent.select(key), {ref: key})
        parts.append(
            orphans.select(F.lit(ref).alias("reference"), _key_text(orphans, ref).alias("key_value"), "n_rows")
        )
    return _union(parts)


def width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its staging width in UTF-8 bytes, per table and column."""
    prepare(spark)
    return check_width(tables.activity_log(spark, root), LOG_WIDTHS, "activity_log").unionByName(
        check_width(tables.song_catalog(spark, root), SONG_WIDTHS, "song_catalog")
    )


def key_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null key in each refresh star table (the post-load checks)."""
    prepare(spark)
    frames = refresh_star_frames(spark, root)
    checks = [("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"),
              ("time", "start_time"), ("songplays", "songplay_id")]
    return _union(
        [
            frames[t].agg(F.count_if(F.col(c).isNull()).cast("long").alias("n_null")).select(
                F.lit(t).alias("table_name"), "n_null"
            )
            for t, c in checks
        ]
    )
