"""Projections, filters and load-time cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.decimals import rescale_decimal
from starforge.functions.text import blank_to_null, text_to_int, truncate_utf8
from starforge.schemas import PLAY_PAGE


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_plays(df: DataFrame, page: str = PLAY_PAGE, column: str = "page") -> DataFrame:
    """Keep song-play events by exact, case-sensitive page equality."""
    return df.where(F.col(column) == F.lit(page))


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blanks_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty and all-whitespace text becomes null in ``cols`` (default: all text columns)."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(
        *[blank_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def truncate_strings(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut text to its column width in UTF-8 bytes, at a character boundary."""
    return df.select(
        *[
            truncate_utf8(c, widths[c]).alias(c) if c in widths else F.col(c)
            for c in df.columns
        ]
    )


def cast_to_schema(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Convert columns to target types. Blank text becomes null before a
    non-text cast; text that does not convert becomes null (``try_cast``), and
    user-id text follows the whole-number rule of :func:`text_to_int`."""
    out = []
    for c in df.columns:
        t = types.get(c)
        src = df.schema[c].dataType
        if t is None or t == src:
            out.append(F.col(c))
        elif isinstance(src, T.StringType) and isinstance(t, T.IntegerType):
            out.append(text_to_int(c).alias(c))
        elif isinstance(src, T.StringType):
            out.append(blank_to_null(c).try_cast(t).alias(c))
        elif isinstance(t, T.DecimalType):
            out.append(rescale_decimal(c, t.precision, t.scale, "round").alias(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return df.select(*out)
