"""Ordered per-key operators that stay parallel when one key is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: str,
    name: str = "prev",
) -> DataFrame:
    """``lag(value) OVER (PARTITION BY keys ORDER BY order)`` without ranking a
    whole key in one task.

    ``bucket`` must be monotone in ``order`` within a key (for example the
    minute of the event time). Rows are ranked within (key, bucket); the first
    row of a bucket takes the last value of the key's previous non-empty
    bucket, found from a per-bucket aggregate (combined map-side) and a window
    over that much smaller table. ``keys`` must not be null.
    """
    ordering = F.struct(*order)
    d = df.withColumn("_pv_b", bucket)
    ends = d.groupBy(*keys, "_pv_b").agg(F.max_by(F.col(value), ordering).alias("_pv_last"))
    ends = ends.select(
        *keys,
        "_pv_b",
        F.lag("_pv_last").over(Window.partitionBy(*keys).orderBy("_pv_b")).alias("_pv_before"),
    )
    w = Window.partitionBy(*keys, "_pv_b").orderBy(*order)
    return (
        d.join(ends, [*keys, "_pv_b"])
        .withColumn(
            name,
            F.when(F.row_number().over(w) == 1, F.col("_pv_before")).otherwise(
                F.lag(value).over(w)
            ),
        )
        .drop("_pv_b", "_pv_before")
    )


def ordered_position(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], path: str, name: str = "position"
) -> DataFrame:
    """``row_number() OVER (PARTITION BY groups ORDER BY order)``, also for groups
    of any size.

    All rows are sorted once, over all tasks, and stored at ``path``, a place that
    isn't used yet. A row's position is its place in its task's part of the group, plus the
    rows of the group in the parts before. ``groups`` must not be null.
    """
    spark = df.sparkSession
    by = [*[F.col(g) for g in groups], *order]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by)
    placed.withColumn("_op_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_op_part", F.shiftright("_op_id", 33))
    # one row for each group and task
    parts = rows.groupBy(*groups, "_op_part").agg(F.min("_op_id").alias("_op_first"), F.count("*").alias("_op_n"))
    before = F.sum("_op_n").over(Window.partitionBy(*groups).orderBy("_op_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*groups, "_op_part", "_op_first", F.coalesce(before, F.lit(0)).alias("_op_before"))
    place = F.col("_op_before") + F.col("_op_id") - F.col("_op_first") + 1
    return rows.join(parts, [*groups, "_op_part"]).select(*df.columns, place.alias(name))
