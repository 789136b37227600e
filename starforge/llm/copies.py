"""Exact copies by deterministic naming of blocks.

Texts are cut into blocks of one size. All blocks are sorted, and the place of a
block among the different ones becomes its name, so equal blocks get equal
whole numbers and no others do. Names of neighbouring blocks form pairs, which
are named in the same way, until one name is left for each text. Two texts have one
name exactly when they are equal; no step relies on hashes being different.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrays import slices_by_bytes
from starforge.session import stored, work_root

BLOCK_BYTES = 4096
#: Bytes of text that are cut into blocks at once.
CUT_BYTES = 8_000_000
ROW = "doc_id long, digest binary, at int, blocks int, copies long"
#: Place of the extra rows that tell which keys a task began and ended with.
BORDER = -1


def _blocks(docs: DataFrame) -> DataFrame:
    """One row for each block of each text with A-Z in lower case; an empty text has one empty block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", CUT_BYTES):
                count, digests, blocks = [], [], []
                for text in part.column("text"):
                    raw = (text.as_py() or "").encode().lower()  # bytes.lower() changes A-Z only
                    own = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)] or [b""]
                    digests.append(hashlib.sha256(raw).digest())
                    count.append(len(own))
                    blocks += own
                row = np.repeat(np.arange(len(count)), count)
                at = np.concatenate([np.arange(n, dtype=np.int32) for n in count])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row)), pa.array(digests, pa.binary()).take(pa.array(row)), pa.array(at),
                        pa.array(np.repeat(count, count), pa.int32()), pa.array(np.ones(len(row), np.int64)), pa.array(blocks, pa.binary()),
                    ],
                    ["doc_id", "digest", "at", "blocks", "copies", "block"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, f"{ROW}, block binary")


def _changes(batch: pa.RecordBatch, keys: list[str], last: tuple | None) -> np.ndarray:
    """Which rows have other keys than the row before."""
    new = np.zeros(len(batch), bool)
    for k in keys:
        column = batch.column(k)
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    new[0] = last != tuple(batch.column(k)[0].as_py() for k in keys)
    return new


def named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the key columns by a name: equal for equal keys, and only for them.

    The rows are range-partitioned by a hash of the keys and by document, so that a
    key that very many documents share is dealt out to several tasks, and sorted by
    hash and keys. Each task counts the different keys it meets. A key that stands at the
    border of two tasks takes its name from the first of them.
    """
    kinds = {f.name: f.dataType.simpleString().replace("bigint", "long") for f in rows.schema.fields}
    border = ", ".join(f"{k} {kinds[k]}" for k in keys)
    own = [c for c in rows.columns if c not in keys]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = (TaskContext.get().partitionId() << 36) - 1, None
        first_hash, begins, ends = None, [], []
        for batch in (b for b in batches if len(b)):
            new = _changes(batch, keys, last)
            names = name + np.cumsum(new)
            h = batch.column("h").to_numpy()
            first_hash = h[0] if first_hash is None else first_hash
            at = lambda i: (*(batch.column(k)[i].as_py() for k in keys), int(names[i]))
            begins += [at(i) for i in np.flatnonzero(new & (h == first_hash))]
            ends = [e for e in ends if e[0] == h[-1]] + [(h[-1], at(i)) for i in np.flatnonzero(new & (h == h[-1]))]
            name, last = int(names[-1]), at(len(batch) - 1)[:-1]
            nothing = [pa.nulls(len(batch), batch.schema.field(k).type) for k in keys]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(names), *nothing], [*own, "name", *keys])
            schema = batch.schema
        if first_hash is not None:
            edge = list(zip(*sorted({*begins, *(e for _, e in ends)})))
            blank = [pa.array([BORDER] * len(edge[0]), pa.int32()) if c == "at" else pa.nulls(len(edge[0]), schema.field(c).type) for c in own]
            columns = [pa.array(e, schema.field(k).type) for k, e in zip(keys, edge)]
            yield pa.RecordBatch.from_arrays([*blank, pa.array(edge[-1], pa.int64()), *columns], [*own, "name", *keys])

    ordered = rows.withColumn("h", F.xxhash64(*keys)).repartitionByRange("h", "doc_id", "digest").sortWithinPartitions("h", *keys)
    found = stored(ordered.mapInArrow(number, f"{ROW}, name long, {border}"), "named_blocks")
    borders = found.where(F.col("at") == BORDER)
    first = borders.groupBy(*keys).agg(F.min("name").alias("first_name"), F.collect_set("name").alias("names"))
    other = first.select("first_name", F.explode("names").alias("name")).where("name <> first_name")
    # about two rows for each task of the sort
    real = found.where(F.col("at") != BORDER).join(F.broadcast(other), "name", "left")
    return real.select(*own, F.coalesce("first_name", "name").alias("name"))


def text_names(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, digest, copies, level and name: texts are equal if level and name are.

    Rows with one doc_id and one text are given once, with their number in
    ``copies``. ``digest`` is the SHA-256 of the text with A-Z in lower case.
    """
    work_root(spark)
    level, rows, done = 0, named(_blocks(docs), ["block"]), []
    while True:
        done.append(rows.where("blocks = 1").withColumn("level", F.lit(level)))
        rest = rows.where("blocks > 1")
        if rest.isEmpty():
            break
        left = F.col("at") % 2 == 0
        pairs = rest.groupBy("doc_id", "digest", F.floor(F.col("at") / 2).cast("int").alias("at"), F.ceil(F.col("blocks") / 2).cast("int").alias("blocks")).agg(
            F.sum(F.when(left, F.col("copies"))).alias("copies"),
            F.max(F.when(left, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1).cast("long")).alias("right"),
        )
        level, rows = level + 1, named(pairs, ["left", "right"])
    names = done[0]
    for more in done[1:]:
        names = names.union(more)
    return names.groupBy("doc_id", "digest", "level", "name").agg(F.sum("copies").alias("copies"))


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    Texts are equal if they are the same after A-Z is put in lower case; nothing
    else is evened out. Of each group of equal texts the row with the largest doc_id
    is kept, and keep_id names it. A null text counts as empty. A row without
    doc_id is kept only if no row of its group has one (keep_id is then null); of
    rows that repeat doc_id and text, one is kept. text_sha256 is the digest of the
    lower-case text. Texts of any length are compared whole; an empty table gives no
    rows, and columns other than doc_id and text are left out.
    """
    names = stored(text_names(spark, docs), "text_names")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return names.join(groups, ["level", "name"]).select("*", each).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
