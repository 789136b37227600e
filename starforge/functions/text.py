"""Text cleaning used while staging: blanks to null, byte-width truncation,
byte-length measurement and a normalised form for fuzzy title comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty and all-whitespace text becomes null; other values are kept untrimmed."""
    c = _col(c)
    return F.when(~c.rlike(r"^\s*$"), c)


def utf8_bytes(c) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(c))


def truncate_utf8(c, width: int) -> Column:
    """Cut text to the longest prefix of at most ``width`` UTF-8 bytes that ends
    on a character boundary. A cast to ``varchar(n)`` does not cut, so the cut
    is made on the bytes and the first prefix that is valid UTF-8 is kept (a
    character is at most four bytes long)."""
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string"))
        for k in range(4)
        if width - k >= 0
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*candidates))


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def text_form(c) -> Column:
    """Unicode NFC form, lower-cased and trimmed: the key under which two texts
    that differ only in case, surrounding spaces or normal form are equal.
    Spark has no Unicode normaliser, so NFC runs as an Arrow-batched pandas UDF."""
    return F.trim(F.lower(_nfc(_col(c))))


def is_whole_number(c) -> Column:
    """Text that is an optionally signed run of decimal digits (spaces around allowed)."""
    return F.trim(_col(c)).rlike(r"^[+-]?[0-9]+$")


def text_to_int(c) -> Column:
    """User-id text to a 32-bit integer: blank, non-integer or out-of-range text
    gives null."""
    c = _col(c)
    return F.when(is_whole_number(c), F.trim(c).try_cast("int"))
