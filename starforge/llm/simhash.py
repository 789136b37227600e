"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds the majority of each bit over the hashes of all word
shingles, so texts that share most shingles differ in few bits. Fingerprints are
split into blocks such that any pair within the distance agrees on two whole
blocks at least. Each choice of two blocks is a join key, and the pairs that
meet on one are verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.session import work_root

#: Fingerprints that meet on one key and are compared pair by pair; larger groups are split first.
PAIRWISE = 32
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text, as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than a shingle form one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1)[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys (longs) and fingerprint (a signed long with the same 64 bits) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column("text")]
            out = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), out], [*keys, "fingerprint"])

    return docs.select(*(F.col(k).cast("long") for k in keys), F.col("text").cast("string")).mapInArrow(
        compute, ", ".join(f"{k} long" for k in (*keys, "fingerprint"))
    )


def _distance(a: str | Column, b: str | Column) -> Column:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within the distance.

    Every returned pair is within ``max_distance`` bits (0, 1 or 2). A pair may be
    given by a chain of such links instead of its own one, when many
    fingerprints lie close together.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:  # distinct fingerprints differ
        return prints.sparkSession.createDataFrame([], "a long, b long")
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(edges[i], edges[i + 1])) for i in range(blocks)]
    signed = [(m | n) - ((m | n) >> 63 << 64) for m, n in combinations(masks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("f").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    keyed = prints.select("f", F.explode(keys).alias("k")).select("f", "k.t", "k.key")
    met = keyed.groupBy("t", "key").count().where("count > 1")
    keyed = keyed.join(met, ["t", "key"])

    few = keyed.where(F.col("count") <= PAIRWISE).groupBy("t", "key").agg(F.sort_array(F.collect_list("f")).alias("fs"))
    few = few.select("fs", F.explode("fs").alias("a")).select("a", F.explode("fs").alias("b")).where("a < b")

    # Two fingerprints at distance 1 or 2 have a common neighbour within one flipped
    # bit. All that share it are within 2 bits of each other: at most 65, linked to one.
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << b >> 63 << 64)) for b in range(64)])
    many = keyed.where(F.col("count") > PAIRWISE).select("f").distinct()
    many = many.select("f", F.explode(flips).alias("flip")).withColumn("near", F.col("f").bitwiseXOR(F.col("flip")))
    if max_distance == 2:
        many = many.groupBy("near").agg(F.collect_list("f").alias("fs")).where(F.size("fs") > 1)
        many = many.select(F.explode("fs").alias("b"), F.array_min("fs").alias("a")).where("a < b")
    else:  # the neighbour itself must be one of them
        many = many.join(prints.select(F.col("f").alias("near")), "near").select(F.col("near").alias("a"), F.col("f").alias("b"))
    return few.union(many.select("a", "b")).where(_distance("a", "b") <= max_distance).distinct()


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id reachable by links.
    A null text counts as empty, and texts without words are linked with each
    other. A row without doc_id stands alone with a null component. Repeated rows
    are returned each; an empty table gives no rows.
    """
    work_root(spark)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    pairs = close_pairs(distinct.select(F.col("fingerprint").alias("f")), max_distance)
    ids = distinct.select(F.col("fingerprint").alias("a"), F.col("first_doc").alias("x"))
    links = pairs.join(ids, "a").join(ids.toDF("b", "y"), "b").select("x", "y")
    components = connected_components(spark, links)
    groups = distinct.join(components, distinct.first_doc == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_per_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near copies, with all its columns.

    The row with the smallest doc_id stays; one without doc_id stays only if no
    other is in its group. Rows that repeat both doc_id and text count as copies
    too, and rows with one doc_id and different texts are grouped by their texts.
    """
    work_root(spark)
    # the documents' own columns get other names meanwhile, as they may be called like those added here
    names = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}
    text, doc_id = names["text"], names["doc_id"]
    hashed = docs.withColumnsRenamed(names).withColumns({"doc_id": F.col(doc_id).cast("long"), "a": F.xxhash64(text), "b": F.xxhash64(F.lit(1), text)})
    keys = ("doc_id", "a", "b")
    rows = fingerprints(hashed.select(*keys, F.col(text).alias("text")), shingle_words, keys=keys).groupBy(*keys, "fingerprint").count().checkpoint()
    pairs = close_pairs(rows.select(F.col("fingerprint").alias("f")).distinct(), max_distance)
    groups = connected_components(spark, pairs).toDF("fingerprint", "component")
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), "a", "b")
    rows = rows.join(groups, "fingerprint", "left").select(*keys, "count", F.coalesce("component", "fingerprint").alias("group"), order.alias("order"))
    first = rows.groupBy("group").agg(F.min("order").alias("first"))
    # most rows stay and are the only ones with their id and text, so only the others are looked up
    marked = rows.join(first, "group").select(F.col("doc_id").alias("id"), F.col("a").alias("x"), F.col("b").alias("y"), "count", (F.col("order") == F.col("first")).alias("stays"))
    marked = marked.where("count > 1 or not stays").checkpoint()
    same = F.expr("doc_id <=> id and a = x and b = y")
    single = hashed.join(marked, same, "left_anti")
    repeated = hashed.join(marked.where("stays"), same, "left_semi").dropDuplicates(list(keys))
    return single.union(repeated).select(*names.values()).toDF(*docs.columns)
