"""Keyed merges with an explicit arrival order.

DataFrames have no row order, so every merge takes ``order``: a list of
columns whose ascending values give arrival order. Each merge is one
``groupBy`` with ``min_by``/``max_by`` over structs; both aggregates combine
partially on the map side, so a key that holds a large share of rows (a hot
listener) is reduced before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first-arriving row per key (all columns kept)."""
    values = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.min_by(F.struct(*values), _order(order)).alias("_row")
    ).select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The last-arriving row per key (all columns kept, nulls included)."""
    values = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), _order(order)).alias("_row")
    ).select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence) -> DataFrame:
    """Row 1 of ``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order_desc DESC)``:
    the row with the largest ordering values; nulls rank lowest. Written as a
    ``max_by`` aggregate so a hot key is combined map-side instead of ranked
    in one task."""
    return last_per_key(df, keys, order_desc)


def insert_ignore(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing rows win; among new
    keys, the first-arriving batch row is inserted."""
    cols = target.columns
    new = first_per_key(batch, keys, order).select(*cols)
    fresh = new.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Sequence,
) -> DataFrame:
    """``ON CONFLICT DO UPDATE SET update_cols``: listed columns take the last
    batch value; other columns keep the stored value, or the first batch value
    for a new key. Target rows rank before batch rows."""
    cols = target.columns
    keep = [c for c in cols if c not in keys and c not in update_cols]
    t = target.select(
        *cols, F.lit(0).alias("_src"), *[F.lit(None).alias(f"_o{i}") for i in range(len(order))]
    )
    b = batch.select(
        *cols,
        F.lit(1).alias("_src"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    ordering = F.struct("_src", *[f"_o{i}" for i in range(len(order))])
    both = t.unionByName(b, allowMissingColumns=False)
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*keep), ordering).alias("_first"))
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), ordering).alias("_last"))
    merged = both.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.col("_last")[c].alias(c))
        else:
            out.append(F.col("_first")[c].alias(c))
    return merged.select(*out)


def upsert_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence
) -> DataFrame:
    """``ON CONFLICT DO UPDATE`` of every non-key column: the last-arriving row
    per key wins, nulls included."""
    cols = target.columns
    return upsert_columns(target, batch, keys, [c for c in cols if c not in keys], order)
