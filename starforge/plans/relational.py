"""The relational load: first-seen songs, last-seen artists, merged users,
distinct play times and one fact row per accepted play with a dense serial key.

Dimensions are merged with what the tables already hold, so a rerun on the
same input leaves them unchanged, while the fact is appended (a rerun adds
every accepted play again with keys continuing from the largest one). New
contents are written and checked (keys, references, widths) before anything
is published.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.aggregates import table_counts
from starforge.operators.merge import insert_ignore
from starforge.operators.quality import (
    check_database,
    check_foreign_key,
    check_primary_key,
    checks_from_table,
    raise_on_failure,
)
from starforge.operators.tables import (
    create_tables,
    load_append,
    load_replace,
    qualified,
    read_table,
    reset_database,
)
from starforge.plans import star
from starforge.plans.specs import RELATIONAL, RELATIONAL_KEYS
from starforge.session import prepare, scratch_path
from starforge.sources import tables

log = logging.getLogger(__name__)

#: Table of the plays that loads rejected, with the reason and the load's id.
REJECTED = "rejected_plays"


class LoadCheckError(ValueError):
    """New star contents break a key, reference or width; nothing was published."""


@dataclass
class RelationalResult:
    database: str
    fact_rows: int
    rejected_rows: int
    unresolved_users: int = 0


def _violations(spark: SparkSession, database: str, staged: dict[str, DataFrame]) -> dict[str, int]:
    """Counts of key, reference and width violations of the staged contents."""
    found = {}
    for name in ("users", "songs", "artists", "time"):
        found[f"{name}.primary_key"] = check_primary_key(staged[name], [RELATIONAL_KEYS[name]])
    fact = staged["songplays"]
    for col, parent in (("user_id", "users"), ("song_id", "songs"), ("artist_id", "artists"), ("start_time", "time")):
        found[f"songplays.{col}"] = check_foreign_key(fact, staged[parent], {col: RELATIONAL_KEYS[parent]})
    found["users.gender.width"] = staged["users"].where(F.char_length("gender") > 1)
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("check"), "n") for k, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["check"]: r["n"] for r in out.collect()}


def run_relational(
    spark: SparkSession,
    catalog: DataFrame,
    log_df: DataFrame,
    known_users: DataFrame,
    database: str,
) -> RelationalResult:
    """Load one batch of catalogue records and log rows into the relational
    star in ``database`` (created with its tables if absent). ``catalog``
    should carry ``_pos`` (position in stored order) when records of one file
    can disagree. The users table starts from ``known_users`` when empty. Pending
    copies are dropped at the end, so reruns don't pile up."""
    prepare(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    create_tables(spark, database, RELATIONAL.values())
    current = {n: read_table(spark, database, n) for n in RELATIONAL}
    plays = star.plays_of(log_df)

    songs = star.songs_first_wins(catalog, target=current["songs"])
    artists = star.artists_last_wins(catalog, target=current["artists"])
    users_base = known_users if current["users"].isEmpty() else current["users"]
    users = star.users_upsert(users_base, plays)
    time = insert_ignore(current["time"], star.time_distinct_plays(plays), ["start_time"], ["start_time"])

    # new contents go to pending tables first; the fact is matched against the
    # new dimensions, then everything is checked before publishing
    run = uuid.uuid4().hex[:12]
    staged: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> None:
        pending = f"_pending_{run}_{name}"
        df.write.saveAsTable(qualified(database, pending))
        staged[name] = read_table(spark, database, pending)

    try:
        for name, df in (("songs", songs), ("artists", artists), ("users", users), ("time", time)):
            stage(name, df.select(*RELATIONAL[name].schema.fieldNames()))
        start = (current["songplays"].agg(F.max("songplay_id")).first()[0] or 0) + 1
        fact = star.songplays_lookup(plays, staged["songs"], staged["artists"], start)
        stage("songplays", fact.select(*RELATIONAL["songplays"].schema.fieldNames()))
        return _publish(spark, database, plays, staged, run)
    finally:
        for name in staged:
            spark.sql(f"DROP TABLE {qualified(database, f'_pending_{run}_{name}')}")


def _publish(spark: SparkSession, database: str, plays: DataFrame, staged: dict[str, DataFrame], run: str) -> RelationalResult:
    """Check the staged contents, then put them into the star's tables."""
    bad = {k: v for k, v in _violations(spark, database, staged).items() if v}
    unresolved = bad.pop("songplays.user_id", 0)  # such plays are valid; their user lacks a name
    if unresolved:
        log.warning("%d plays by users that have no row in users", unresolved)
    if bad:
        raise LoadCheckError(f"load not published, violations: {bad}")
    for name in ("songs", "artists", "users", "time"):
        load_replace(staged[name], database, name)
    load_append(staged["songplays"], database, "songplays")
    rejected = star.rejected_plays(plays).withColumn("load_id", F.lit(run))
    rejected.write.mode("append").saveAsTable(qualified(database, REJECTED))
    n_rejected = read_table(spark, database, REJECTED).where(F.col("load_id") == run).count()
    if n_rejected:
        log.warning("%d plays rejected (null time or non-integer user id); kept in %s", n_rejected, REJECTED)
    return RelationalResult(database, staged["songplays"].count(), n_rejected, unresolved)


def _fresh_database(spark: SparkSession, name: str) -> str:
    database = f"{name}_{uuid.uuid4().hex[:10]}"
    reset_database(spark, database, scratch_path(spark, database))
    return database


def _inputs(spark: SparkSession, root: str):
    return (
        tables.song_catalog(spark, root, position=True),
        tables.activity_log(spark, root),
        tables.load(spark, root, "known_users"),
    )


def relational_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the relational load once into a fresh database; return the fact."""
    prepare(spark)
    database = _fresh_database(spark, "relational")
    run_relational(spark, *_inputs(spark, root), database)
    return read_table(spark, database, "songplays")


def relational_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the relational load twice on the same input; return table counts."""
    prepare(spark)
    database = _fresh_database(spark, "relational")
    inputs = _inputs(spark, root)
    run_relational(spark, *inputs, database)
    run_relational(spark, *inputs, database)
    return table_counts(
        spark, {n: read_table(spark, database, n) for n in ("songplays", "users", "songs", "artists", "time")}
    )


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Load the relational star, run every configured check and report actual,
    expected and pass per check. :func:`checked_relational_load` is the same
    job raising when a check fails."""
    prepare(spark)
    database = _fresh_database(spark, "relational")
    run_relational(spark, *_inputs(spark, root), database)
    return check_database(spark, database, checks_from_table(tables.load(spark, root, "quality_checks")))


def checked_relational_load(spark: SparkSession, root: str) -> DataFrame:
    """The relational load followed by the quality gate: every check runs,
    then :class:`starforge.operators.quality.QualityCheckError` names each
    failed check."""
    return raise_on_failure(run_quality_checks(spark, root))


def _relational_fact_sql() -> str:
    from starforge.plans.dimensions import CATALOG_DIMENSIONS_CTE

    return (
        "WITH " + CATALOG_DIMENSIONS_CTE + """,
p AS (SELECT * FROM activity_log
      WHERE page = 'NextSong' AND ts IS NOT NULL
        AND regexp_full_match(trim(userId), '[+-]?[0-9]+')
        AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL)
SELECT row_number() OVER (ORDER BY p.file_path, p.ts, p.sessionId NULLS FIRST, p.itemInSession NULLS FIRST,
                     p.artist NULLS FIRST, p.auth NULLS FIRST, p.firstName NULLS FIRST, p.gender NULLS FIRST,
                     p.lastName NULLS FIRST, p.length NULLS FIRST, p.level NULLS FIRST, p.location NULLS FIRST,
                     p.method NULLS FIRST, p.page NULLS FIRST, p.registration NULLS FIRST, p.song NULLS FIRST,
                     p.status NULLS FIRST, p.userAgent NULLS FIRST, p.userId NULLS FIRST) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, CAST(trim(p.userId) AS INTEGER) AS user_id,
       p.level, l.song_id, l.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_lookup l
  ON l.title = p.song AND l.name = p.artist AND l.duration = CAST(p.length AS FLOAT)
"""
    )


RELATIONAL_STAR_LOAD_SQL = _relational_fact_sql()
