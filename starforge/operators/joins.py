"""SQL's ``NOT IN`` as a join that scales with both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_not_in(
    batch: DataFrame, target: DataFrame, key: str, target_key: str | None = None
) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is ``NOT IN`` the target's keys, with SQL
    null semantics: a null target key rejects every row; a null batch key
    passes only when the target is empty.

    Spark plans ``NOT IN`` as a null-aware anti join that always broadcasts
    the target; here two scalars about the target are computed first and the
    common case runs as a plain ``left_anti`` join on non-null keys, which may
    shuffle when the target is large.
    """
    tk = target_key or key
    stats = target.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(tk).isNull()).alias("n_null")
    ).first()
    if stats["n_null"] > 0:
        return batch.limit(0)
    if stats["n"] == 0:
        return batch
    keys = target.select(F.col(tk).alias("_not_in_key")).distinct()
    return batch.where(F.col(key).isNotNull()).join(
        keys, F.col(key) == F.col("_not_in_key"), "left_anti"
    )
