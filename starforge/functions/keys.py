"""Surrogate keys: an MD5 content key, a sparse unique id and dense serial ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.timeparts import timestamp_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id as decimal text immediately followed
    by the start time as ``yyyy-MM-dd HH:mm:ss``; null if either part is null
    (``concat``, unlike ``concat_ws``, propagates nulls)."""
    return F.md5(F.concat(_col(session_id).cast("string"), timestamp_text(start_time)))


def unique_key() -> Column:
    """A unique, non-consecutive 64-bit id, assigned without any coordination
    between tasks (partition index in the upper bits, row index in the lower)."""
    return F.monotonically_increasing_id()


def serial_key(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column | None,
    order: Sequence[Column],
    start: int = 1,
    name: str = "songplay_id",
) -> DataFrame:
    """Attach dense ids ``start, start+1, ...`` in arrival order.

    Arrival order is ``group_cols`` then ``order``. ``bucket`` must be monotone
    in ``order`` within a group (for example the minute of ``ts`` when the order
    starts with ``ts``); it splits a large group, such as one huge file, into
    pieces so no single task ranks a whole group.

    A global ``row_number`` would run in one task. Instead rows are counted per
    (group, bucket); group offsets come from a running sum over the per-group
    totals (one row per group, e.g. per file) and bucket offsets from a running
    sum within each group; each row adds its rank within its bucket.
    Exact repeats take consecutive ids in either order. A null in a group column
    is a value like any other and comes first.

    Group and bucket are one struct column: ranking and adding offsets then need
    the same distribution, so whole rows are shuffled once. Structs with equal
    fields are equal, nulls included.
    """
    groups = [f"_sk_at.g{i}" for i in range(len(group_cols))]
    b = bucket if bucket is not None else F.lit(0).cast("long")
    # a null bucket sorts first, as a null ts does in the order
    b = F.coalesce(b.cast("long"), F.lit(-(2**63)))
    d = df.withColumn("_sk_at", F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)], b.alias("bucket")))
    counts = d.groupBy("_sk_at").agg(F.count(F.lit(1)).alias("_sk_n"))
    counts = counts.withColumn("_sk_group", F.struct(*groups))
    before = Window.unboundedPreceding
    group_off = counts.groupBy("_sk_group").agg(F.sum("_sk_n").alias("_sk_gn")).select(
        "_sk_group",
        F.coalesce(F.sum("_sk_gn").over(Window.orderBy("_sk_group").rowsBetween(before, -1)), F.lit(0)).alias("_sk_goff"),
    )
    in_group = Window.partitionBy("_sk_group").orderBy("_sk_at.bucket").rowsBetween(before, -1)
    bucket_off = counts.withColumn("_sk_boff", F.coalesce(F.sum("_sk_n").over(in_group), F.lit(0)))
    offsets = bucket_off.join(group_off, "_sk_group").select(
        "_sk_at", (F.col("_sk_goff") + F.col("_sk_boff")).alias("_sk_base")
    )
    rank = F.row_number().over(Window.partitionBy("_sk_at").orderBy(*order))
    return (
        d.withColumn("_sk_rank", rank)
        .join(offsets, "_sk_at")
        .withColumn(name, (F.lit(start) + F.col("_sk_base") + F.col("_sk_rank") - 1).cast("long"))
        .drop("_sk_at", "_sk_base", "_sk_rank")
    )
