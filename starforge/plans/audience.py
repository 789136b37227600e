"""Reports on who listens, when and for how long.

Each function takes ``(spark, root)`` for a data folder and returns a DataFrame;
``*_SQL`` constants state the same result in SQL. A listener or a day can hold
a large share of all rows, so ordered logic runs within short spans of time and
carries its result from span to span in a table with one row a span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_date, epoch_ms_to_timestamp
from starforge.operators.windows import previous_value
from starforge.plans import star
from starforge.session import prepare
from starforge.sources import tables

DAY_MS, MINUTE_MS = 86_400_000, 60_000


def _month(ms) -> Column:
    """First day of the UTC month of an epoch-millisecond value."""
    return F.trunc(epoch_ms_to_date(ms), "month")


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners of each sign-up month play in that and each later month.

    A listener signed up in the month of their earliest registration. The grid is
    complete: a month in which nobody of a cohort plays shows 0.
    """
    prepare(spark)
    is_play = (F.col("page") == "NextSong") & F.col("ts").isNotNull()
    # one row per listener and month of plays, and one for all that is no play
    seen = tables.activity_log(spark, root).groupBy("userId", F.when(is_play, _month("ts")).alias("month")).agg(
        F.min(_month(F.col("registration").try_cast("long"))).alias("cohort_month")
    )
    months = seen.where(F.col("month").isNotNull()).select("month").distinct()
    last = months.agg(F.max("month")).first()[0]
    listeners = seen.where(F.col("userId") != "").groupBy("userId").agg(
        F.min("cohort_month").alias("cohort_month"), F.collect_set("month").alias("months")
    ).where(F.col("cohort_month").isNotNull())
    active = listeners.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("n_active")
    )
    sizes = listeners.groupBy("cohort_month").agg(F.count("*").alias("n_listeners"))
    to_last = F.when(F.col("cohort_month") <= F.lit(last), F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month")))
    grid = sizes.select("*", F.explode(to_last).alias("month")).join(months, "month", "left_semi")
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "n_listeners", n_active.alias("n_active"), (n_active / F.col("n_listeners")).alias("retention")
    )


SIGNUP_COHORT_RETENTION_SQL = """
WITH l AS (
  SELECT userId, CAST(date_trunc('month', make_timestamp(CAST(min(registration) AS BIGINT) * 1000)) AS DATE) AS cohort_month
  FROM activity_log WHERE userId <> '' AND registration IS NOT NULL GROUP BY userId),
p AS (SELECT userId, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month
      FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL),
m AS (SELECT DISTINCT month FROM p),
a AS (SELECT cohort_month, month, count(DISTINCT userId) AS n FROM l JOIN p USING (userId) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS n_listeners FROM l GROUP BY ALL)
SELECT s.cohort_month, m.month, s.n_listeners, coalesce(a.n, 0) AS n_active, coalesce(a.n, 0) / s.n_listeners AS retention
FROM s JOIN m ON m.month >= s.cohort_month LEFT JOIN a ON a.cohort_month = s.cohort_month AND a.month = m.month
"""


def play_report_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners by month, plan level and gender, with every subtotal.

    ``all_months``, ``all_levels`` and ``all_genders`` tell a total from a group
    whose level or gender is unknown.
    """
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("ts").isNotNull())
    per_user = plays.groupBy(
        _month("ts").alias("month"), "level", "gender", F.when(F.col("userId") != "", F.col("userId")).alias("uid")
    ).agg(F.count("*").alias("n"))
    return per_user.cube("month", "level", "gender").agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}s") for c in ("month", "level", "gender")],
        F.sum("n").alias("n_plays"),
        F.countDistinct("uid").alias("n_users"),
    )


PLAY_REPORT_SUBTOTALS_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level, gender, nullif(userId, '') AS uid
           FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT month, level, gender, grouping(month) = 1 AS all_months, grouping(level) = 1 AS all_levels,
       grouping(gender) = 1 AS all_genders, count(*) AS n_plays, count(DISTINCT uid) AS n_users
FROM p GROUP BY CUBE (month, level, gender) HAVING count(*) > 0
"""


def peak_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions open at one moment of each day, and the first such moment.

    A session is open from its first to its last event. Starts and ends are summed
    within each minute, on top of what earlier minutes of the day leave open.
    """
    prepare(spark)
    spans = tables.activity_log(spark, root).where("sessionId is not null and ts is not null").groupBy("sessionId").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    day = lambda ms: F.floor(F.col(ms) / DAY_MS)
    spans = spans.select("first", "last", F.explode(F.sequence(day("first"), day("last"))).alias("day"))
    begin = F.greatest(F.col("first"), F.col("day") * DAY_MS)
    after = F.col("last") + 1
    steps = F.array(F.struct(begin.alias("ms"), F.lit(1).alias("change")), F.struct(after.alias("ms"), F.lit(-1).alias("change")))
    changes = (
        spans.select("day", F.inline(steps))
        .where(F.col("ms") < (F.col("day") + 1) * DAY_MS)
        .groupBy("day", F.floor(F.col("ms") / MINUTE_MS).alias("minute"), "ms")
        .agg(F.sum("change").alias("change"))
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("net"))
    minutes = minutes.select("day", "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open_before"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("ms"))
    opened = changes.withColumn("within", within).join(minutes, ["day", "minute"])
    peak = F.max(F.struct((F.col("open_before") + F.col("within")).alias("n"), (-F.col("ms")).alias("back")))
    return opened.groupBy("day").agg(peak.alias("peak")).select(
        epoch_ms_to_date(F.col("day") * DAY_MS).alias("day"),
        F.col("peak.n").alias("peak_sessions"),
        epoch_ms_to_timestamp(-F.col("peak.back")).alias("peak_at"),
    )


PEAK_OPEN_SESSIONS_SQL = """
WITH s AS (SELECT min(ts) AS a, max(ts) AS b FROM activity_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL GROUP BY sessionId),
d AS (SELECT a, b, unnest(range(a // 86400000, b // 86400000 + 1)) AS day FROM s),
e AS (SELECT day, greatest(a, day * 86400000) AS ms, 1 AS change FROM d
      UNION ALL SELECT day, b + 1, -1 FROM d WHERE b + 1 < (day + 1) * 86400000),
m AS (SELECT day, ms, sum(change) AS change FROM e GROUP BY day, ms),
o AS (SELECT day, ms, sum(change) OVER (PARTITION BY day ORDER BY ms) AS n FROM m)
SELECT CAST(make_timestamp(day * 86400000000) AS DATE) AS day, CAST(n AS BIGINT) AS peak_sessions, make_timestamp(ms * 1000) AS peak_at
FROM o QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, ms) = 1
"""


def advert_before_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """The last advert each listener was shown before each of their upgrades.

    The latest advert is looked for on the day of the upgrade, then among the last
    adverts of the listener's earlier days.
    """
    prepare(spark)
    upgrade, advert = (F.col("page") == p for p in ("Submit Upgrade", "Roll Advert"))
    events = tables.activity_log(spark, root).where((F.col("userId") != "") & F.col("ts").isNotNull() & (upgrade | advert))
    events = events.groupBy("userId", F.floor(F.col("ts") / DAY_MS).alias("day"), "ts").agg(
        F.max(upgrade).alias("upgrade"), F.max(F.when(advert, F.col("ts"))).alias("advert")
    )
    days = events.groupBy("userId", "day").agg(F.max("advert").alias("advert"))
    earlier = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("userId", "day", F.max("advert").over(earlier).alias("earlier"))
    same_day = Window.partitionBy("userId", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("today", F.max("advert").over(same_day)).where("upgrade").join(days, ["userId", "day"])
    advert_ms = F.coalesce("today", "earlier")
    return found.select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("upgraded_at"),
        epoch_ms_to_timestamp(advert_ms).alias("advert_at"),
        ((F.col("ts") - advert_ms) / 1000).alias("wait_s"),
    )


ADVERT_BEFORE_UPGRADE_SQL = """
WITH u AS (SELECT DISTINCT userId, ts FROM activity_log WHERE userId <> '' AND ts IS NOT NULL AND page = 'Submit Upgrade'),
a AS (SELECT DISTINCT userId, ts FROM activity_log WHERE userId <> '' AND ts IS NOT NULL AND page = 'Roll Advert')
SELECT u.userId AS user_id, make_timestamp(u.ts * 1000) AS upgraded_at, make_timestamp(a.ts * 1000) AS advert_at,
       (u.ts - a.ts) / 1000 AS wait_s
FROM u ASOF LEFT JOIN a ON a.userId = u.userId AND a.ts < u.ts
"""


def artist_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """How long each artist was heard in each month, and their share of all listening.

    A play is heard until its song ends or the session's next play starts. Rows
    that repeat exactly count once.
    """
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where("ts is not null and sessionId is not null and artist is not null")
    plays = plays.where((F.col("length") > 0) & (F.col("length") < float("inf"))).distinct()
    starts = plays.select("sessionId", "ts").distinct()
    # the next start is the one before in backward order
    starts = previous_value(starts, ["sessionId"], -F.floor(F.col("ts") / DAY_MS), [-F.col("ts")], "ts", "next")
    heard = F.least(F.col("length"), F.coalesce((F.col("next") - F.col("ts")) / 1000, F.col("length")))
    per_artist = plays.join(starts, ["sessionId", "ts"]).groupBy(_month("ts").alias("month"), "artist").agg(
        F.count("*").alias("n_plays"), F.sum(heard).alias("heard_s")
    )
    total = per_artist.groupBy("month").agg(F.sum("heard_s").alias("total_s"))
    return per_artist.join(total, "month").select("month", "artist", "n_plays", "heard_s", (F.col("heard_s") / F.col("total_s")).alias("share"))


ARTIST_LISTENING_TIME_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL AND artist IS NOT NULL AND isfinite(length) AND length > 0),
n AS (SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next FROM (SELECT DISTINCT sessionId, ts FROM p)),
a AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, artist, count(*) AS n_plays,
             sum(least(length, coalesce((next - ts) / 1000, length))) AS heard_s
      FROM p JOIN n USING (sessionId, ts) GROUP BY ALL)
SELECT *, heard_s / sum(heard_s) OVER (PARTITION BY month) AS share FROM a
"""
