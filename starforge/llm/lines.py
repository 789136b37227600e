"""Removing lines that an earlier document already holds.

Only a hash of each line, its document and its position are shuffled. The hashes
are range-partitioned and sorted by document, the first holder of each is read
off in that order, and the outcome is a bitmap per document that tells which
lines stay. Texts are cut by these bitmaps where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACE = " \t\n\x0b\x0c\r"
#: Parts in which the holders of one line are gathered before they meet.
PARTS = 32


def lines_of(text: str = "text") -> Column:
    """Lines of a text; a null or empty one is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case, as bytes to hash.

    The bytes are read as Latin-1, for which Spark's lower() is fast. It also moves
    the first bytes C3-DE of two-byte characters to E3-FE, which no two-byte
    character begins with, so different lines stay different.
    """
    return F.lower(F.decode(F.encode(line, "UTF-8"), "ISO-8859-1"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines of each document stay.

    A line of at least ``min_chars`` characters that several documents hold stays
    in the one with the smallest doc_id only (all its occurrences there). Returns
    doc_id, text_hash and keep, a map from n to the bits of lines 64 n to
    64 n + 63 (1: the line stays). Words and documents that keep all lines are
    left out.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    trimmed = F.trim(F.col("line"), F.lit(SPACE))
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", text_hash, F.posexplode(lines_of()).alias("at", "line"))
        .select("doc_id", "text_hash", "at", trimmed.alias("line"))
        .where(F.length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"))
    )
    parts = lines.groupBy("h", "g", F.pmod("doc_id", F.lit(PARTS)).alias("part")).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    key = Window.partitionBy("h", "g")
    shared = (
        parts.repartitionByRange("h", "g")
        .sortWithinPartitions("h", "g", "first_doc")
        .select(
            "h", "g",
            F.row_number().over(key.orderBy("first_doc")).alias("nth"),
            F.first("first_doc").over(key.orderBy("first_doc")).alias("first_doc"),
            F.max("last_doc").over(key).alias("last_doc"),
        )
        .where("nth = 1 and last_doc > first_doc")
        .select("h", "g", "first_doc")
    )
    dropped = lines.join(shared, ["h", "g"]).where("doc_id > first_doc")
    words = dropped.groupBy("doc_id", "text_hash", F.shiftright("at", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, at % 64)"))).alias("bits")
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")
    )


def _cut(docs: DataFrame, min_chars: int) -> DataFrame:
    """Add _lines and _kept, the lines before and after."""
    names = {c: f"_doc_{i}" for i, c in enumerate(docs.columns)}
    own = docs.select(*[F.col(c).alias(n) for c, n in names.items()], F.xxhash64("text").alias("_hash"))
    maps = keep_bitmaps(docs.select("doc_id", "text"), min_chars)
    stays = lambda line, at: F.coalesce(F.expr("1L").bitwiseAND(F.call_function("shiftright", F.col("keep")[F.shiftright(at, 6)], at % 64)), F.lit(1)) == 1
    joined = own.join(maps, (own[names["doc_id"]] == maps.doc_id) & (own["_hash"] == maps.text_hash), "left")
    lines = joined.withColumn("_lines", lines_of(names["text"]))
    kept = F.when(F.col("keep").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays))
    # the documents' own names come back last, as one of them may be "keep"
    return lines.withColumn("_kept", kept).select(*names.values(), "_lines", "_kept").withColumnsRenamed({n: c for c, n in names.items()})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents without repeated lines, with all their columns.

    A line is compared without white space at its ends and with A-Z in lower
    case. A document whose lines all go keeps an empty text; a null text stays
    null. Documents with a null doc_id keep all lines. Rows with one doc_id count
    as one document.
    """
    text = F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n"))
    return _cut(docs, min_chars).withColumn("text", text).select(docs.columns)


def repeated_line_report(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256 (of the text that is left) of every document."""
    return _cut(docs.select("doc_id", "text"), min_chars).select(
        "doc_id",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("_kept", "\n"), 256).alias("kept_sha256"),
    )
