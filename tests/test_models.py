"""Recommendations and lapse risk: what they promise on made-up rows, and how well they do on later plays."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from helpers import log_frame, play
from starforge.operators.windows import ordered_position
from starforge.plans import lapse, recommend
from starforge.session import scratch_path
from starforge.sources import tables


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_in_large_groups(spark, parts):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaab"), rng.randint(0, 400), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(parts)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that groups lie in several tasks
    try:
        got = ordered_position(df, ["g"], [F.desc("v"), F.asc("i")], scratch_path(spark, "positions")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want, n = [], Counter()
    for g, v, i in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        n[g] += 1
        want.append((g, v, i, n[g]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_recommendations_follow_taste_and_leave_out_what_was_heard(spark):
    rng = random.Random(2)
    songs = {"rock": [f"r{i:02}" for i in range(30)], "jazz": [f"j{i:02}" for i in range(30)]}
    heard = {(f"{kind}{u}", s) for kind in songs for u in range(400) for s in rng.sample(songs[kind], 12)}
    heard |= {("everything", s) for own in songs.values() for s in own} | {("nearly", s) for own in songs.values() for s in own[3:]}
    got = defaultdict(list)
    frame = spark.createDataFrame(sorted(heard), "user_id string, song_id string")
    for r in recommend.recommend_songs(spark, frame).collect():
        got[r["user_id"]].append((r["rank"], r["song_id"], r["score"]))
    assert "everything" not in got and len(got["nearly"]) == 6
    own = 0
    for user, found in got.items():
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, len(found) + 1))
        assert [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
        assert len({s for _, s, _ in found}) == len(found) and not any((user, s) in heard for _, s, _ in found)
        own += sum(s[0] == user[0] for _, s, _ in found)
    assert all(len(found) == 10 for user, found in got.items() if user != "nearly")
    assert own > 0.9 * 10 * 800
    assert recommend.recommend_songs(spark, frame.limit(0)).count() == 0


def test_recommendations_hit_what_is_played_later(spark, sf001):
    log, catalog = tables.activity_log(spark, sf001), tables.song_catalog(spark, sf001, position=True)
    until = recommend.LEARNED_UNTIL
    pairs = lambda df: {tuple(r) for r in df.collect()}
    old = pairs(recommend.heard_songs(log, catalog, until))
    new = pairs(recommend.heard_songs(log.where(F.col("ts") >= int(until.timestamp() * 1000)), catalog, dt.datetime(2100, 1, 1, tzinfo=dt.UTC)))
    order = [s for s, _ in sorted(Counter(s for _, s in old).items(), key=lambda c: (-c[1], c[0]))]
    popular = {(u, s) for u in {u for u, _ in old} for s in [s for s in order if (u, s) not in old][:10]}
    found = {(r["user_id"], r["song_id"]) for r in recommend.song_recommendations(spark, sf001).collect()}
    assert len(found) == len(popular) and len(found & new) >= 0.5 * len(popular & new) > 0


def test_listeners_who_play_less_are_at_greater_risk(spark):
    day = lambda d: int((lapse.KNOWN_UNTIL - dt.timedelta(days=d)).timestamp() * 1000)
    rows = []
    for u in range(200):
        keen = u % 2
        rows += [play(userId=str(u), ts=day(d)) for d in ((40, 45, 50, 55) if keen else (55,))]  # before the last month
        rows += [play(userId=str(u), ts=day(d)) for d in ((3, 8, 20) if keen else (28,)) if keen or u % 4]
    rows += [play(userId="new", ts=day(1)), play(userId="", ts=day(1)), play(userId="later", ts=day(-5)), play(userId="none", ts=None)]
    spark.range(3).observe(Observation(), F.count("*")).collect()  # sessions with observed queries can't ship some models
    daily = lapse.daily_plays(log_frame(spark, rows), lapse.KNOWN_UNTIL)
    risk = {r["user_id"]: r["risk"] for r in lapse.lapse_risks(daily).collect()}
    assert set(risk) == {str(u) for u in range(200)} | {"new"}
    assert all(0 <= r <= 1 for r in risk.values()) and max(risk[str(u)] for u in range(1, 200, 2)) < min(risk[str(u)] for u in range(0, 200, 2))
    recent = daily.where("days_ago < 31")
    assert {r["risk"] for r in lapse.lapse_risks(recent).collect()} == {0.5}  # nothing to learn from
    loyal = daily.where("user_id in ('1', '3', '5')")
    assert {r["risk"] for r in lapse.lapse_risks(loyal).collect()} == {0.2}
