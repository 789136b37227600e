"""End-to-end jobs: reruns, counts, gates and their properties."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.operators.quality import QualityCheckError
from starforge.operators.tables import read_table
from starforge.plans import approx, refresh, relational, users_history, warehouse
from starforge.session import scratch_path
from starforge.sources import tables

from helpers import rows_of, same_rows


def duck(folder):
    con = duckdb.connect()
    for t in ["activity_log", "song_catalog", "known_users", "landing_files", "raw_log_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_relational_rerun_keeps_dimensions_and_appends_fact(spark, odd):
    inputs = (
        tables.song_catalog(spark, odd, position=True),
        tables.activity_log(spark, odd),
        tables.load(spark, odd, "known_users"),
    )
    db = "rerun_test"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_path(spark, db)}'")
    relational.run_relational(spark, *inputs, db)
    first = {t: rows_of(read_table(spark, db, t)) for t in ("users", "songs", "artists", "time", "songplays")}
    relational.run_relational(spark, *inputs, db)
    for t in ("users", "songs", "artists", "time"):
        assert rows_of(read_table(spark, db, t)) == first[t], t
    fact = read_table(spark, db, "songplays")
    n1 = len(first["songplays"])
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(1, 2 * n1 + 1))
    second = fact.where(F.col("songplay_id") > n1).withColumn("songplay_id", F.col("songplay_id") - n1)
    assert rows_of(second) == first["songplays"]


def test_relational_users_table_has_unique_keys(spark, sf001):
    db = "rel_keys"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_path(spark, db)}'")
    relational.run_relational(
        spark, tables.song_catalog(spark, sf001, position=True), tables.activity_log(spark, sf001),
        tables.load(spark, sf001, "known_users"), db,
    )
    users = read_table(spark, db, "users")
    assert users.count() == users.select("user_id").distinct().count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_warehouse_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = rows_of(warehouse.warehouse_star_load(spark, folder))
    want = duck(folder).execute(warehouse.WAREHOUSE_STAR_LOAD_SQL).fetchall()
    assert same_rows(got, want)


def test_warehouse_rerun_multiplies(spark, sf001):
    once = dict(rows_of(warehouse.warehouse_star_load(spark, sf001)))
    twice = dict(rows_of(warehouse.table_row_counts(spark, sf001)))
    for t in ("staging_events", "staging_songs", "songs", "artists", "time"):
        assert twice[t] == 2 * once[t], t
    assert twice["users"] == once["users"]
    assert twice["songplays"] == 5 * once["songplays"]  # first load once, then the doubled join (4x)


def test_refresh_is_repeatable_and_gated(spark, sf001):
    db = "refresh_test"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_path(spark, db)}'")
    catalog, log = tables.song_catalog(spark, sf001), tables.activity_log(spark, sf001)
    checks = tables.load(spark, sf001, "quality_checks")
    first = rows_of(refresh.run_refresh(spark, catalog, log, db, checks, raise_failed=False))
    tabs = {t: rows_of(read_table(spark, db, t)) for t in ("songplays", "users", "songs", "artists", "time")}
    second = rows_of(refresh.run_refresh(spark, catalog, log, db, checks, raise_failed=False))
    assert first == second
    for t, rows in tabs.items():
        assert rows_of(read_table(spark, db, t)) == rows, t
    failed = sorted(r[0] for r in first if not r[3])
    if failed:
        with pytest.raises(QualityCheckError) as err:
            refresh.run_refresh(spark, catalog, log, db, checks, raise_failed=True)
        assert err.value.failed == failed


def test_fact_loads(spark, sf001):
    fact = rows_of(refresh.hashed_fact(spark, sf001))
    appended = rows_of(refresh.fact_append_load(spark, sf001))
    assert appended == sorted(fact + fact, key=repr)
    assert rows_of(refresh.fact_replace_load(spark, sf001)) == fact


def test_monthly_backfill_reads_only_its_folder_and_replaces(spark, sf001):
    out = scratch_path(spark, "backfill")
    log, cat = tables.activity_log(spark, sf001), tables.song_catalog(spark, sf001)
    dec = refresh.backfill_month(spark, log, cat, dt.datetime(2018, 12, 5), out)
    n = dec.count()
    n_keys = dec.select("songplay_id", "start_time", "session_id").distinct().count()
    again = refresh.backfill_month(spark, log, cat, dt.datetime(2018, 12, 20), out)
    assert again.count() == n
    refresh.backfill_month(spark, log, cat, dt.datetime(2018, 11, 1), out)
    assert spark.read.parquet(out).count() > n
    want = (
        log.where(F.col("file_path").startswith("log_data/2018/12/") & (F.col("page") == "NextSong")).count()
    )
    assert n_keys <= want <= n


def _fold_users(known: pd.DataFrame, log: pd.DataFrame) -> set:
    """Day-by-day fold written as a plain loop, as the reference for the job."""
    users = {int(r.user_id): (r.first_name, r.last_name, r.gender, r.level) for r in known.itertuples()}
    p = log[(log.page == "NextSong") & log.ts.notna() & log.firstName.notna() & log.lastName.notna()
            & log.level.notna() & log.userId.fillna("").str.fullmatch(r"\s*[+-]?[0-9]+\s*")].copy()
    p["uid"] = p.userId.str.strip().astype(int)
    p["day"] = pd.to_datetime(p.ts, unit="ms").dt.date
    p = p.sort_values(["ts", "file_path", "sessionId", "itemInSession"], na_position="first", kind="stable")
    changes = set()
    for day, rows in p.groupby("day", sort=True):
        before = dict(users)
        for r in rows.itertuples():
            if r.uid in users:
                f, last, g, _ = users[r.uid]
                users[r.uid] = (f, last, g, r.level)
            else:
                users[r.uid] = (r.firstName, r.lastName, r.gender, r.level)
        for uid in set(rows.uid):
            if uid not in before or before[uid] != users[uid]:
                changes.add((day, uid, users[uid][3], uid not in before))
    return changes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_users_daily_change_log_equals_a_plain_fold(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in users_history.users_daily_change_log(spark, folder).collect()}
    known = pd.read_parquet(f"{folder}/known_users.parquet")
    log = pd.read_parquet(f"{folder}/activity_log.parquet")
    assert got == _fold_users(known, log)


def test_approximations_meet_their_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(
        ((d, (u, n)) for d, u, n in con.execute(
            "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT nullif(userId, '')), count(*) "
            "FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1").fetchall())
    )
    for r in approx.approx_daily_listeners(spark, sf001).collect():
        u, n = exact[r["day"]]
        assert r["n_plays"] == n
        assert abs(r["n_users_est"] - u) <= (1 if u < 20 else 0.05 * u)
    lengths = con.execute(
        "SELECT level, list(length ORDER BY length) FROM activity_log "
        "WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY level").fetchall()
    per_level = {lv: v for lv, v in lengths}
    for r in approx.approx_play_length_percentiles(spark, sf001).collect():
        vals = per_level[r["level"]]
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    counts = con.execute(
        "SELECT song, artist, count(*) FROM activity_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL"
    ).fetchall()
    total = sum(c for _, _, c in counts)
    got = {(r["song"], r["artist"]): r["n_plays_est"] for r in approx.approx_top_songs(spark, sf001).collect()}
    for s, a, c in counts:
        if c > total / 1000:
            assert (s, a) in got
        if c < total / 2000:
            assert (s, a) not in got
        if (s, a) in got:
            assert c <= got[(s, a)] <= c + total / 10000
