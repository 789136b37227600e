"""Fitting numbers into fixed-point decimal columns.

An insert of a double into ``decimal(p, s)`` rounds half away from zero; a bulk
file load into the same column truncates toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_decimal(c, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, as ``decimal(precision, scale)``."""
    return _col(c).cast(DecimalType(precision, scale))


def truncate_decimal(c, precision: int, scale: int) -> Column:
    """Truncate toward zero to ``scale`` places, as ``decimal(precision, scale)``.
    2.9 gives 2 and -2.9 gives -2 at scale 0."""
    c = _col(c)
    t = F.when(c >= 0, F.floor(c, F.lit(scale))).otherwise(F.ceil(c, F.lit(scale)))
    return t.cast(DecimalType(precision, scale))


def rescale_decimal(c, precision: int, scale: int, mode: str = "round") -> Column:
    """``mode='round'`` for inserts, ``mode='truncate'`` for bulk loads."""
    if mode == "round":
        return round_decimal(c, precision, scale)
    if mode == "truncate":
        return truncate_decimal(c, precision, scale)
    raise ValueError(f"unknown mode {mode!r}")


def whole_part(c) -> Column:
    """The whole-number part of a double, truncated toward zero, as a long."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")
