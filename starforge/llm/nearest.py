"""Approximate nearest neighbours by counting collisions in one-dimensional projections.

Each vector is projected on random lines, and the projections on each line are
sorted. A window around a query's own place holds the vectors that collide with it
on that line. A vector that collides on enough lines is a candidate and is
verified by its true cosine. While a query has too few candidates its windows are
widened, which acts like hashing anew with wider buckets.

Vectors and queries are dealt out in blocks, and each block of queries visits each
block of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.vectors import matrix, numbered_blocks, same_width, unit_rows, usable
from starforge.session import work_root

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 512
LINES = 96
#: Share of the lines on which a candidate collides.
COLLISIONS = 0.6
#: Windows are widened until so large a share of a block, and so many vectors, are candidates.
CANDIDATE_SHARE, MIN_CANDIDATES = 0.2, 100
FIRST_WIDTH, WIDER = 0.6, 1.2


def collision_candidates(vectors: np.ndarray, queries: np.ndarray, wanted: int) -> np.ndarray:
    """Which vectors (columns) are candidates of each query (rows); rows are unit vectors."""
    lines = np.random.default_rng(7).normal(size=(vectors.shape[1], LINES))
    places = np.empty((LINES, len(vectors)), np.int32)
    projected = (vectors @ lines).T
    order = np.argsort(projected, axis=1)
    np.put_along_axis(places, order, np.arange(len(vectors), dtype=np.int32)[None], axis=1)
    projected = np.take_along_axis(projected, order, axis=1)
    own = (queries @ lines).T
    found = np.zeros((len(queries), len(vectors)), bool)
    todo, width = np.arange(len(queries)), FIRST_WIDTH
    while len(todo):
        hits = np.zeros((len(todo), len(vectors)), np.uint8)
        for line in range(LINES):
            low = np.searchsorted(projected[line], own[line, todo] - width, "left").astype(np.int32)
            high = np.searchsorted(projected[line], own[line, todo] + width, "right").astype(np.int32)
            hits += (places[line] - low[:, None]).view(np.uint32) < (high - low).view(np.uint32)[:, None]
        found[todo] = hits >= COLLISIONS * LINES
        todo = todo[found[todo].sum(axis=1) < min(wanted, len(vectors))]
        width *= WIDER
    return found


def _search_block(rows: pa.Table, k: int) -> pa.Table:
    is_query = rows.column("is_query").to_numpy()
    vectors, queries = rows.filter(pa.array(~is_query)), rows.filter(pa.array(is_query))
    out: list[tuple[int, int, float]] = []
    if len(vectors) and len(queries):
        x, y = same_width(matrix(vectors.column("embedding")), matrix(queries.column("embedding")))
        x, y = unit_rows(x), unit_rows(y)
        ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        found = collision_candidates(x, y, max(MIN_CANDIDATES, int(CANDIDATE_SHARE * len(x))))
        for q, candidates in enumerate(found):
            at = np.flatnonzero(candidates & (ids != query_ids[q]))
            near = x[at] @ y[q]
            if len(at) > k:  # keep ties of the last place
                best = near >= np.partition(near, -k)[-k] - 1e-9
                at = at[best]
            score = (x[at] * y[q]).sum(axis=1)  # equal vectors get equal scores
            best = np.lexsort((ids[at], -score))[:k]
            out += zip([int(query_ids[q])] * len(best), ids[at[best]].tolist(), score[best].tolist())
    columns = list(zip(*out)) or [(), (), ()]
    types = [pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors found nearest to each query by cosine: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. A vector is no neighbour of a query
    with its own vec_id. Ties go to the smaller vec_id. Rows without a vec_id and
    vectors that are null, zero or hold null or non-finite components take no part.
    A query gets fewer rows only if there are fewer vectors. A repeated row of
    vectors is a neighbour of its own; of query rows with one vec_id, the one with the
    smallest vector is searched.
    """
    work_root(spark)
    vectors, queries = (t.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull()) for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, m = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-n // VECTORS_PER_BLOCK)), max(1, -(-m // QUERIES_PER_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.select(
        "vec_id", "embedding", F.lit(False).alias("is_query"),
        numbered_blocks(vectors, "vec_id", n, VECTORS_PER_BLOCK).alias("block"), every(query_blocks).alias("query_block"),
    )
    right = queries.select("vec_id", "embedding", F.lit(True).alias("is_query"), every(blocks).alias("block"), numbered_blocks(queries, "vec_id", m, QUERIES_PER_BLOCK).alias("query_block"))
    found = left.union(right).groupBy("block", "query_block").applyInArrow(lambda rows: _search_block(rows, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
