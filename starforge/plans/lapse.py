"""The risk that a listener stops playing songs.

A logistic model learns from the recent past: how listeners had played up to one
month ago, and who of them played no song in the month since. It is then applied to how
they have played up to now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import star
from starforge.session import prepare, stored
from starforge.sources import tables

DAY_MS, INF = 86_400_000, float("inf")
MONTH_DAYS = 31
#: What the risk is told from, and the least and largest weight of each: playing more never raises it, a longer pause never lowers it.
HABITS = {"recent_plays": (-INF, 0.0), "recent_days": (-INF, 0.0), "quiet_days": (0.0, INF)}
KNOWN_UNTIL = dt.datetime(2019, 1, 1, tzinfo=dt.UTC)


def daily_plays(log_df: DataFrame, until: dt.datetime) -> DataFrame:
    """``user_id``, ``days_ago`` (whole days before ``until``, from 0) and ``n`` plays."""
    end = int(until.timestamp() * 1000)
    plays = star.plays_of(log_df).where((F.col("userId") != "") & (F.col("ts") < end))
    return plays.groupBy(F.col("userId").alias("user_id"), F.floor((F.lit(end) - 1 - F.col("ts")) / DAY_MS).alias("days_ago")).agg(F.count("*").alias("n"))


def listener_habits(daily: DataFrame, days_back: int = 0) -> DataFrame:
    """What is known of each listener ``days_back`` days before the end: plays and days
    with a play in the month before, and days since their last play (all but the last
    on a logarithmic scale), and ``lapsed``, whether no play followed."""
    age = F.col("days_ago") - days_back
    recent = (age >= 0) & (age < MONTH_DAYS)
    habits = daily.groupBy("user_id").agg(
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0))).alias("recent_plays"),
        F.log1p(F.count_if(recent)).alias("recent_days"),
        F.min(F.when(age >= 0, age)).alias("quiet_days"),
        F.when(F.count_if(age < 0) > 0, 0.0).otherwise(1.0).alias("lapsed"),
    )
    quiet = F.least("quiet_days", F.lit(MONTH_DAYS)).cast("double")
    return habits.where(F.col("quiet_days").isNotNull()).withColumn("quiet_days", quiet)


def lapse_risks(daily: DataFrame) -> DataFrame:
    """``user_id`` and ``risk``, the estimated probability of no play in the coming month.

    If all listeners of the past did the same, or there were none, habits tell nothing,
    and the risk of everyone is (lapsed + 1) / (listeners + 2).
    """
    past, now = listener_habits(daily, MONTH_DAYS), listener_habits(daily)
    n, lapsed = past.agg(F.count("*"), F.coalesce(F.sum("lapsed"), F.lit(0.0))).first()
    if lapsed in (0, n):
        return now.select("user_id", F.lit((lapsed + 1) / (n + 2)).alias("risk"))
    least, most = (Matrices.dense(1, len(HABITS), bounds) for bounds in zip(*HABITS.values()))
    model = LogisticRegression(labelCol="lapsed", lowerBoundsOnCoefficients=least, upperBoundsOnCoefficients=most).fit(
        VectorAssembler(inputCols=list(HABITS), outputCol="features").transform(past)
    )
    odds = F.lit(float(model.intercept))
    for habit, weight in zip(HABITS, model.coefficients.toArray()):
        odds += float(weight) * F.col(habit)
    return now.select("user_id", (1 / (1 + F.exp(-odds))).alias("risk"))


def lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """The risk of each listener of 2018 to play no song from 2019 on."""
    prepare(spark)
    return lapse_risks(stored(daily_plays(tables.activity_log(spark, root), KNOWN_UNTIL), "daily_plays"))
