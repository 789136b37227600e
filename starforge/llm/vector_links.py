"""Near-duplicate vectors by an epsilon grid order join.

Vectors are rotated to their principal directions and sorted by the cells of a
grid on the leading ones, whose width is the largest distance of a link. The sorted
sequence is cut into intervals. Two intervals meet only if their cells are near, and
the join of two intervals halves them again and again, leaving out all parts that
are provably too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.vectors import matrix, same_width, unit_rows, usable
from starforge.session import work_root

#: Vectors of one interval, and of the smallest parts that are compared one by one.
INTERVAL, LEAF = 2048, 256
DIRECTIONS = 3


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal directions of all unit vectors, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                x = unit_rows(same_width(matrix(pa.chunked_array([batch.column("embedding")])), np.zeros((0, width)))[0])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(moments, "cell int, value double")
    total = np.zeros(width * width)
    for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():  # width x width rows
        total[r["cell"]] = r["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1][:, :DIRECTIONS]


def _intervals(distinct: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """Vectors in grid order with the number of their interval."""
    places = ", ".join(f"p{i} double, c{i} int" for i in range(directions.shape[1]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = same_width(matrix(pa.chunked_array([batch.column("embedding")])), directions.T)[0]
            p = (unit_rows(x) if len(x) else x) @ directions
            columns = [c for i in range(p.shape[1]) for c in (pa.array(p[:, i]), pa.array(np.floor(p[:, i] / reach).astype(np.int32)))]
            names = [n for i in range(p.shape[1]) for n in (f"p{i}", f"c{i}")]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    def number(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in frames:
            numbers = []
            for label in batch.column("label").to_pylist():
                if size == INTERVAL or label != last:
                    block, size, last = block + 1, 0, label
                numbers.append(block)
                size += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "block"])

    schema = "label string, first_id long, copies long, embedding array<double>"
    order = ["label", *(f"c{i}" for i in range(directions.shape[1])), "p0"]
    grid = distinct.mapInArrow(project, f"{schema}, {places}")
    return grid.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number, f"{schema}, {places}, block long")


def _near_blocks(vectors: DataFrame, reach: float, directions: int) -> DataFrame:
    """Pairs of intervals (a <= b) whose boxes are within reach of each other."""
    bounds = [f(f"p{i}").alias(f"{n}{i}") for i in range(directions) for f, n in ((F.min, "low"), (F.max, "high"))]
    boxes = vectors.groupBy("block").agg(F.first("label").alias("label"), *bounds)
    slots = F.explode(F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach) + 1))
    boxes = boxes.withColumn("slot", slots)
    a, b = boxes.alias("a"), boxes.alias("b")
    near = (F.col("a.label") == F.col("b.label")) & (F.col("a.slot") == F.col("b.slot")) & (F.col("a.block") <= F.col("b.block"))
    for i in range(directions):
        near &= (F.col(f"a.low{i}") <= F.col(f"b.high{i}") + reach) & (F.col(f"b.low{i}") <= F.col(f"a.high{i}") + reach)
    return a.join(b, near).select(F.col("a.block").alias("a"), F.col("b.block").alias("b")).distinct()


class _Join:
    """Links between two sorted intervals: how many each vector has, and enough of them to connect all."""

    def __init__(self, x, y, p, q, x_copies, y_copies, least: float, reach: float, same: bool):
        self.x, self.y, self.p, self.q, self.least, self.reach, self.same = x, y, p, q, least, reach, same
        self.x_copies, self.y_copies = x_copies, y_copies
        self.x_links, self.y_links = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
        self.edges: list[np.ndarray] = []
        self.join(0, len(x), 0, len(y))

    def join(self, a: int, b: int, c: int, d: int) -> None:
        if a == b or c == d:
            return
        p, q = self.p[a:b], self.q[c:d]
        gap = np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)).clip(0)
        if (gap * gap).sum() > self.reach * self.reach:
            return
        if max(b - a, d - c) > LEAF:
            if b - a >= d - c:
                middle = (a + b) // 2
                self.join(a, middle, c, d)
                self.join(middle, b, c, d)
            else:
                middle = (c + d) // 2
                self.join(a, b, c, middle)
                self.join(a, b, middle, d)
            return
        linked = self.x[a:b] @ self.y[c:d].T >= self.least
        if self.same:
            linked &= np.arange(a, b)[:, None] != np.arange(c, d)
        if linked.any():
            self.x_links[a:b] += linked @ self.y_copies[c:d]
            if not self.same:
                self.y_links[c:d] += self.x_copies[a:b] @ linked
            self.edges.append(_connecting(linked) + [a, c])


def _connecting(linked: np.ndarray) -> np.ndarray:
    """Some of the links of a leaf that connect whatever all of them connect."""
    i, j = np.nonzero(linked)
    if len(i) <= 2 * sum(linked.shape):
        return np.column_stack([i, j])
    far = sum(linked.shape)
    label = np.arange(linked.shape[0])
    kept = []
    while True:  # each round links every column to its smallest row, and rows to those of their columns
        of_column = np.where(linked, label[:, None], far).min(axis=0)
        best = np.where(linked, of_column, far)
        new = np.minimum(label, best.min(axis=1))
        column = np.flatnonzero(of_column < far)
        kept.append(np.column_stack([np.where(linked, label[:, None], far).argmin(axis=0)[column], column]))
        row = np.flatnonzero(best.min(axis=1) < far)
        kept.append(np.column_stack([row, best.argmin(axis=1)[row]]))
        if (new == label).all():
            return np.unique(np.concatenate(kept), axis=0)
        label = new


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    ``vectors`` has vec_id, label and embedding. Two vectors are linked if their
    labels are equal and their cosine is at least ``min_cosine`` (above 0).
    n_links counts the others linked directly, component_id is the smallest vec_id
    reachable by links, and kept marks the vector that has it. Rows without a label
    or vec_id, and vectors that are null, zero or hold null or non-finite
    components, have no links. Rows with one vec_id count each; a shorter vector is
    compared as if it ended in zeros.
    """
    work_root(spark)
    keyed = vectors.select(
        "vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.xxhash64("embedding").alias("g"), F.xxhash64(F.lit(1), "embedding").alias("h"),
    )
    real = keyed.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = real.groupBy("label", "g", "h").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = distinct.checkpoint()
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    directions = principal_directions(distinct, width)
    grid = _intervals(distinct.select("label", "first_id", "copies", "embedding"), directions, reach).checkpoint()
    pairs = _near_blocks(grid, reach, directions.shape[1]).withColumn("pair", F.struct("a", "b"))
    sides = pairs.select("pair", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    places = [f"p{i}" for i in range(directions.shape[1])]

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), *((f"c{i}", "ascending") for i in range(len(places))), ("p0", "ascending")])
        block = rows.column("block").to_numpy()
        cut = int(np.searchsorted(block, block[0], "right"))
        same = cut == len(rows)
        x = unit_rows(matrix(rows.column("embedding")))
        p = np.column_stack([rows.column(c).to_numpy() for c in places])
        copies, ids = rows.column("copies").to_numpy(), rows.column("first_id").to_numpy()
        other = slice(0, cut) if same else slice(cut, None)
        found = _Join(x[:cut], x[other], p[:cut], p[other], copies[:cut], copies[other], min_cosine, reach, same)
        edges = np.concatenate(found.edges) if found.edges else np.zeros((0, 2), np.int64)
        links = [(ids[:cut], found.x_links), (ids[other], found.y_links)]
        a = np.concatenate([*(i[n > 0] for i, n in links), ids[:cut][edges[:, 0]]])
        b = np.concatenate([*(i[n > 0] for i, n in links), ids[other][edges[:, 1]]])
        n = np.concatenate([*(n[n > 0] for _, n in links), np.zeros(len(edges), np.int64)])
        return pa.table([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "links"])

    work = grid.join(sides, "block").select("pair", "block", "first_id", "copies", "embedding", *places, *(f"c{i}" for i in range(len(places))))
    found = work.groupBy("pair").applyInArrow(join, "a long, b long, links long").checkpoint()
    links = found.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(spark, found.where("a <> b").select("a", "b"))
    groups = (
        distinct.select("label", "g", "h", "first_id", "copies")
        .join(links, "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "g", "h", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "label", "g", "h").join(groups, ["label", "g", "h"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
