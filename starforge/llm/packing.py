"""Packing tokenised documents into training sequences of one length.

Documents of one length are interchangeable, so the plan is made from the
number of pieces of each length: at most ``capacity`` numbers, whatever the size
of the corpus. Pieces above a third of the capacity share a sequence with one
other such piece at most; each, from the longest down, is matched with the
longest one that fits beside it. Shorter pieces then fill the tightest gaps.
Spark numbers the pieces of each length, and the plan turns a piece's number
into its sequence and place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.arrays import offsets_of
from starforge.llm.bpe import encode_documents, map_encoded
from starforge.session import work_root

#: Pieces of one length that are numbered in one sort.
PIECES_PER_SALT = 100_000
PLACEMENT = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts`` maps a length (1 to ``capacity``) to its number of pieces. Each
    row of the result is (length, first number, pieces per sequence, first
    sequence, offset), sorted: pieces numbered from the first number on fill
    the sequences from the first sequence on.
    """
    left = {size: n for size, n in sorted(counts.items(), reverse=True) if n}
    if left and not (0 < min(left) and max(left) <= capacity):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    opened = 0

    def place(size: int, each: int, first: int, sequences: int, offset: int) -> None:
        plan.append((size, used[size], each, first, offset))
        used[size] += each * sequences
        left[size] -= each * sequences

    def add_gap(size: int, first: int, sequences: int) -> None:
        if size and sequences:
            gaps.setdefault(size, []).append((first, sequences))

    large = [size for size in left if 3 * size > capacity]
    for size in large:
        for other in large:
            if not left[size]:
                break
            if other > size or size + other > capacity:
                continue
            pairs = left[size] // 2 if other == size else min(left[size], left[other])
            if pairs:
                # a pair of equal pieces is two pieces in a row of one sequence
                if other == size:
                    place(size, 2, opened, pairs, 0)
                else:
                    place(size, 1, opened, pairs, 0)
                    place(other, 1, opened, pairs, size)
                add_gap(capacity - size - other, opened, pairs)
                opened += pairs
        if n := left[size]:
            place(size, 1, opened, n, 0)
            add_gap(capacity - size, opened, n)
            opened += n

    free = sorted(gaps)
    for size in [s for s in left if 3 * s <= capacity]:
        while left[size]:
            at = int(np.searchsorted(free, size))
            if at == len(free):  # no gap is wide enough: open new sequences
                each = capacity // size
                sequences = max(1, left[size] // each)
                gap, first = capacity, opened
                opened += sequences
            else:
                gap = free[at]
                first, there = gaps[gap].pop()
                each = gap // size
                sequences = min(there, max(1, left[size] // each))
                if there > sequences:
                    gaps[gap].append((first + sequences, there - sequences))
                if not gaps[gap]:
                    del gaps[gap], free[at]
            each = min(each, left[size])
            place(size, each, first, sequences, capacity - gap)
            if rest := gap - each * size:
                if rest not in gaps:
                    free.insert(int(np.searchsorted(free, rest)), rest)
                add_gap(rest, first, sequences)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2 ... among the pieces of one length.

    A length that many pieces share is dealt over several groups by a hash of
    the piece, each numbered by itself and set off by the groups before it.
    """
    salts = max(1, pieces.count() // PIECES_PER_SALT)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy("length", "_salt").count()
        .select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    return (
        salted.withColumn("_own", F.row_number().over(own) - 1)
        .join(starts, ["length", "_salt"])
        .withColumn("number", F.col("_own") + F.col("_before"))
        .drop("_salt", "_own", "_before")
    )


def document_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int, separator: int) -> DataFrame:
    """Lengths of the pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and the separator. One longer than
    ``capacity`` is cut into pieces of that length; the last may be shorter.
    """

    def rows(_, doc_id, ids, offsets):
        lengths = np.diff(offsets) + 1
        joined = np.full(offsets[-1] + len(lengths), separator, "<u4")
        starts = offsets_of(lengths)
        joined[np.arange(offsets[-1]) + np.repeat(np.arange(len(lengths)), lengths - 1)] = ids
        count = -(-lengths // capacity)
        doc = np.repeat(np.arange(len(lengths)), count)
        piece = np.arange(len(doc)) - np.repeat(offsets_of(count)[:-1], count)
        start = piece * capacity
        size = np.minimum(capacity, lengths[doc] - start)
        raw, at = memoryview(joined).cast("B"), starts[doc] + start
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + size).tolist())]
        columns = [doc_id.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(crc, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_encoded(spark, docs, tokenizer_path, schema, rows)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), sequence_id and offset (its place there). Sequences have
    no gaps. A null or empty text is one piece that holds the separator; rows
    with the same doc_id are placed each; other columns are ignored; an empty
    table gives no rows.
    """
    work_root(spark)
    pieces = document_pieces(spark, docs, tokenizer_path, capacity, separator).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = packing_plan(counts, capacity)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = plan[:, 0] << 44 | plan[:, 1]
        for f in frames:
            length, number = f["length"].to_numpy(), f["number"].to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(key, length << 44 | number, "right") - 1].T
            number = number - first
            f["sequence_id"] = sequence + number // each
            f["offset"] = offset + number % each * length
            yield f.drop(columns="number")

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered_by_length(pieces).select(*columns, "number").mapInPandas(place, PLACEMENT)


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_path: str, placement: DataFrame, separator: int = 0) -> DataFrame:
    """The token ids of every sequence of a placement: sequence_id, ids array<int>.

    doc_id must be unique. A sequence gathers at most its capacity in tokens.
    """
    ids = encode_documents(spark, docs, tokenizer_path).withColumn("ids", F.concat("ids", F.array(F.lit(separator))))
    piece = F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (
        placement.join(ids, "doc_id")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", piece.alias("ids")))).alias("parts"))
        .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
    )
