"""Day-by-day history of the users dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_date
from starforge.plans import star
from starforge.session import prepare
from starforge.sources import tables


def daily_user_changes(known_users: DataFrame, plays: DataFrame) -> DataFrame:
    """Fold plays into the users dimension one UTC day at a time and report,
    per day, the users whose stored row changed or who were added:
    ``(day, user_id, level, is_new)``.

    Names and gender never change once a user is stored (new users take them
    from their first play), so a row changes only through ``level``, which
    after a day is the level of the user's last play that day. The fold is
    therefore one aggregate per (user, day), combined map-side, and a window
    over each user's days, with no per-day loop.
    """
    batch = star.user_batch(plays).where(F.col("ts").isNotNull())
    order = F.struct("ts", "file_path", "sessionId", "itemInSession")
    per_day = batch.groupBy("user_id", epoch_ms_to_date("ts").alias("day")).agg(
        F.max_by("level", order).alias("level")
    )
    known = known_users.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("level").alias("_stored")
    )
    w = Window.partitionBy("user_id").orderBy("day")
    j = per_day.join(known, "user_id", "left").withColumn("_prev_day_level", F.lag("level").over(w))
    before = F.coalesce(F.col("_prev_day_level"), F.col("_stored"))
    is_new = F.col("_stored").isNull() & F.col("_prev_day_level").isNull() & (F.row_number().over(w) == 1)
    return (
        j.withColumn("is_new", is_new)
        .where(F.col("is_new") | (F.col("level") != before))
        .select("day", "user_id", "level", "is_new")
    )


def users_daily_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Daily change log of the users dimension, starting from the stored users."""
    prepare(spark)
    return daily_user_changes(
        tables.load(spark, root, "known_users"), star.plays_of(tables.activity_log(spark, root))
    )
