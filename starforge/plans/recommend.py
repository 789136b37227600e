"""Song recommendations learned from what all listeners play.

Listeners are grouped by taste: a factor model places each of them by the songs
they play, and near ones form a group. A song's score for a listener is the share of
their group that heard it. Small groups say little, so the share is drawn towards
that of all listeners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.windows import ordered_position
from starforge.plans import star
from starforge.session import prepare, scratch_path, stored, work_root
from starforge.sources import tables

FACTORS, TASTE_GROUPS, SEED = 8, 16, 7
#: All listeners together count as much as so many of a listener's own group.
PRIOR_LISTENERS = 200
LEARNED_UNTIL = dt.datetime(2019, 1, 1, tzinfo=dt.UTC)


def heard_songs(log_df: DataFrame, catalog: DataFrame, until: dt.datetime) -> DataFrame:
    """Distinct ``(user_id, song_id)`` of the plays before ``until`` that match a catalogue song."""
    plays = star.plays_of(log_df).where((F.col("userId") != "") & (F.col("ts") < int(until.timestamp() * 1000)))
    played = plays.select(F.col("userId").alias("user_id"), "song", "artist", "length").distinct()
    lookup = star.song_lookup_table(star.songs_first_wins(catalog), star.artists_last_wins(catalog))
    return star.attach_song(played, lookup).where(F.col("song_id").isNotNull()).select("user_id", "song_id").distinct()


def taste_groups(heard: DataFrame) -> DataFrame:
    """``user_id``, ``taste`` (the number of a group) and ``n_heard`` of each listener."""
    # the factor model takes 31-bit numbers; the few ids that share one are placed together
    number = lambda c: F.pmod(F.xxhash64(c), F.lit(2**31 - 1)).cast("int").alias(c)
    ratings = heard.select(number("user_id"), number("song_id"), F.lit(1.0).alias("rating"))
    als = ALS(rank=FACTORS, maxIter=5, implicitPrefs=True, userCol="user_id", itemCol="song_id", ratingCol="rating", seed=SEED)
    places = als.fit(ratings).userFactors.select("id", array_to_vector("features").alias("features"))
    model = KMeans(k=TASTE_GROUPS, seed=SEED, distanceMeasure="euclidean").fit(places)
    taste = model.transform(places).select("id", F.col("prediction").alias("taste"))
    listeners = heard.groupBy("user_id").agg(F.count("*").alias("n_heard"))
    return listeners.withColumn("id", number("user_id")).join(taste, "id").drop("id")


def song_scores(heard: DataFrame, listeners: DataFrame) -> DataFrame:
    """``taste``, ``song_id`` and ``score`` of every song that anyone heard, for each group."""
    sizes = listeners.groupBy("taste").agg(F.count("*").alias("size"))
    of_group = heard.join(listeners, "user_id").groupBy("taste", "song_id").agg(F.count("*").alias("n"))
    of_all = of_group.groupBy("song_id").agg(F.sum("n").alias("n_all"))
    groups = [(r["taste"], r["size"]) for r in sizes.collect()]  # TASTE_GROUPS rows
    everyone = sum(size for _, size in groups)
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("taste"), F.lit(s).alias("size")) for t, s in groups]))
    grid = of_all.select("song_id", "n_all", each.alias("g")).select("song_id", "n_all", "g.*")
    share = (F.coalesce("n", F.lit(0)) + PRIOR_LISTENERS * F.col("n_all") / everyone) / (F.col("size") + PRIOR_LISTENERS)
    return grid.join(of_group, ["taste", "song_id"], "left").select("taste", "song_id", share.alias("score"))


def recommend_songs(spark: SparkSession, heard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the highest score that each listener of ``heard`` hasn't heard.

    Of a group's songs in order of their score, a listener who heard n needs the first
    n + k at most, so the work grows with the songs heard, not with listeners times songs.
    """
    work_root(spark)
    heard = stored(heard, "heard_songs")
    if heard.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, song_id string, score double")
    listeners = stored(taste_groups(heard), "taste_groups")
    scores = song_scores(heard, listeners)
    ranked = ordered_position(scores, ["taste"], [F.desc("score"), F.asc("song_id")], scratch_path(spark, "ranked_songs"))
    wanted = listeners.select("user_id", "taste", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_heard") + k)).alias("position"))
    new = wanted.join(ranked, ["taste", "position"]).join(heard, ["user_id", "song_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "song_id", "score")


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogue songs for each listener, learned from the plays before 2019."""
    prepare(spark)
    log, catalog = tables.activity_log(spark, root), tables.song_catalog(spark, root, position=True)
    return recommend_songs(spark, heard_songs(log, catalog, LEARNED_UNTIL))
