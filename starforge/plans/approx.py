"""Approximate listening statistics with stated error bounds.

Distinct listeners use HyperLogLog++ sketches (``approx_count_distinct``),
percentiles use Greenwald-Khanna summaries (``percentile_approx``), top songs
a frequent-items sketch (``approx_top_k``); all are partial aggregates merged across tasks, so memory per group is bounded
whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_date
from starforge.plans import star
from starforge.session import prepare
from starforge.sources import tables

# Requested relative standard deviation of the distinct-count sketch. Spark
# picks 2^13 registers for it (standard error about 1.15%), so a 5% error is
# more than four standard errors away; small counts use linear counting,
# which is near exact.
LISTENER_RSD = 0.015
# Percentile summary accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
# Items tracked by the frequent-items sketch, divided by the support. Its error
# is at most 3.5 / items of all rows, here under a tenth of the support.
SKETCH_ITEMS = 48


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with a play: estimated distinct listeners, exact plays."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("ts").isNotNull())
    uid = F.when(F.col("userId") != "", F.col("userId"))
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.approx_count_distinct(uid, LISTENER_RSD).alias("n_users_est"),
        F.count(F.lit(1)).alias("n_plays"),
    )


def approx_play_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per level: exact play count and approximate 50th, 90th and 99th
    percentiles of played length, each a length present in the group."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_songs(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """(song, artist) pairs played more than ``support`` of all plays with a
    song, from one pass. Each task keeps a frequent-items sketch of fixed size,
    whose counts are never too low and too high by a tenth of the threshold at
    most. ``support`` must be 0.00005 or more."""
    prepare(spark)
    plays = star.plays_of(tables.activity_log(spark, root)).where(F.col("song").isNotNull())
    pair = F.to_json(F.struct("song", "artist"))  # the sketch takes single values
    found = plays.select(pair.alias("pair")).agg(
        F.expr(f"approx_top_k(pair, {int(1.2 / support) + 1}, {int(SKETCH_ITEMS / support)})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") > F.col("n") * support)
        .select(F.from_json("item", "song string, artist string").alias("pair"), F.col("count").alias("n_plays_est"))
        .select("pair.song", "pair.artist", "n_plays_est")
    )
