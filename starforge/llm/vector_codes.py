"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are learned by rounds of assigning all parts and averaging them. A
metric tree over the parts spares most distances. It is built from the middle out: some
far-apart anchors gather the points nearest to them, the balls around these groups
are merged upwards in pairs, and large groups are split downwards in the same way.
Every ball keeps the sum and number of its points. An assignment goes down the tree
with the list of entries that may still be nearest to some point of the ball. When one
entry is left, it owns the whole ball, and the kept sum is all that is needed.

Trees are built once, for blocks of vectors, and stored; a round sends the codebooks
to all blocks and gets a sum and a number for each entry back.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.vectors import matrix, same_width
from starforge.session import stored, work_root

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are whole numbers of 1/SCALE; larger ones than LARGEST count as that.
SCALE, LARGEST = 1024, 1 << 25
#: Vectors of one tree, and points of a ball that is not split further.
BLOCK, LEAF = 4096, 48


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of whole numbers, by products in doubles where these are exact."""
    most = max(np.abs(x).max(initial=0), np.abs(y).max(initial=0))
    kind = np.float64 if x.shape[1] * (2 * int(most)) ** 2 < 1 << 53 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)


class _Ball:
    """Points (by number), the ball around their mean, and the two balls they come from."""

    def __init__(self, points: np.ndarray, members: np.ndarray, children: tuple = ()):
        own = points[members]
        self.members, self.children = members, children
        self.sum = own.sum(axis=0)
        self.centre = self.sum / len(own)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(axis=1).max()))


def _anchor_groups(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """The members by the nearest of about as many anchors as the root of their number."""
    own = points[members].astype(np.float64)
    anchors = [own[0]]
    owner = np.zeros(len(own), np.int64)
    distance = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    while len(anchors) ** 2 < len(own) and distance.max() > 0:
        new = own[distance.argmax()]
        # a point closer to its anchor than half the way to the new one can't change
        half = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1)) / 2
        open_ = np.flatnonzero(distance >= half[owner] * (1 - 1e-9))
        found = np.sqrt(((own[open_] - new) ** 2).sum(axis=1))
        closer = found < distance[open_]
        owner[open_[closer]], distance[open_[closer]] = len(anchors), found[closer]
        anchors.append(new)
    return [members[owner == a] for a in range(len(anchors)) if (owner == a).any()]


def _merged(points: np.ndarray, balls: list[_Ball]) -> _Ball:
    """One ball from many, by merging the two that make the smallest ball again and again."""
    count = len(balls)
    centre, radius = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    around = lambda i: (np.sqrt(((centre - centre[i]) ** 2).sum(axis=1)) + radius + radius[i]) / 2
    size = np.array([around(i) for i in range(count)])
    np.fill_diagonal(size, np.inf)
    for _ in range(count - 1):
        a, b = np.unravel_index(size.argmin(), size.shape)
        balls[a] = _Ball(points, np.concatenate([balls[a].members, balls[b].members]), (balls[a], balls[b]))
        balls[b] = None
        centre[a], radius[a] = balls[a].centre, balls[a].radius
        gone = np.array([ball is None for ball in balls])
        size[a] = np.where(gone, np.inf, around(a))
        size[:, a] = size[a]
        size[a, a] = size[b] = size[:, b] = np.inf
    return next(ball for ball in balls if ball is not None)


def _grow(points: np.ndarray, members: np.ndarray, leaf: int) -> _Ball:
    ball = _Ball(points, members)
    if len(members) <= leaf or ball.radius == 0:
        return ball
    return _merged(points, [_grow(points, group, leaf) for group in _anchor_groups(points, members)])


class MetricTree:
    """The balls over one part of a block of vectors, from the root down.

    ``order`` tells which vector each point belongs to. Ball i holds the points
    from spans[i, 0] to spans[i, 1]; its first child is ball i + 1 and its second ball
    spans[i, 2], or it has none if that is 0.
    """

    def __init__(self, **arrays: np.ndarray):
        self.arrays = arrays
        self.points, self.order, self.spans = arrays["points"], arrays["order"], arrays["spans"].tolist()
        self.sums, self.radius = arrays["sums"], arrays["radius"].tolist()
        self.centres = self.sums / np.diff(arrays["spans"][:, :2])

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF) -> MetricTree:
        root = _grow(points, np.arange(len(points)), leaf)
        spans, sums, radius, todo = [], [], [], [(root, 0, -1)]
        while todo:
            ball, start, parent = todo.pop()
            if parent >= 0:
                spans[parent][2] = len(spans)
            if ball.children:
                first, second = ball.children
                todo += [(second, start + len(first.members), len(spans)), (first, start, -1)]
            spans.append([start, start + len(ball.members), 0])
            sums.append(ball.sum)
            radius.append(ball.radius)
        return cls(points=points[root.members], order=root.members, spans=np.array(spans), sums=np.array(sums), radius=np.array(radius))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each point, and the sum and number of the points of each entry; ties go to the first."""
        nearest = np.empty(len(self.points), np.int64)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        places = entries.astype(np.float64)
        todo = [(0, np.arange(len(entries)))]
        while todo:
            ball, open_ = todo.pop()
            start, stop, second = self.spans[ball]
            apart = places[open_] - self.centres[ball]
            distance = (apart * apart).sum(axis=1)
            best = distance.argmin()
            # how far each entry may come ahead of the best one within the ball, with room for rounding
            gain = 2 * self.radius[ball] * np.sqrt(((apart - apart[best]) ** 2).sum(axis=1))
            open_ = open_[distance - distance[best] <= gain + 1e-6 * (1 + distance[best] + gain)]
            if len(open_) == 1:
                nearest[start:stop] = open_[0]
                sums[open_[0]] += self.sums[ball]
                counts[open_[0]] += stop - start
            elif second:
                todo += [(second, open_), (ball + 1, open_)]
            else:
                own = self.points[start:stop]
                found = open_[squared_distances(own, entries[open_]).argmin(axis=1)]
                nearest[start:stop] = found
                np.add.at(sums, found, own)
                np.add.at(counts, found, 1)
        return nearest, sums, counts


def _whole_parts(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Parts (first axis) of each vector in whole numbers; ``width`` components make a part."""
    rows = same_width(matrix(column), np.zeros((0, PARTS * width)))[0]
    whole = np.clip(np.floor(SCALE * rows), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(-1, PARTS, width).transpose(1, 0, 2)


def _tree_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and a metric tree for each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            trees = [MetricTree.build(p, LEAF).dump() for p in _whole_parts(pa.chunked_array([part.column("embedding")]), width)]
            columns = [[part.column("vec_id").to_pylist()], [part.column("label").to_pylist()], [trees]]
            types = [pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["ids", "labels", "trees"])

    return vectors.mapInArrow(build, "ids array<long>, labels array<string>, trees array<binary>")


def _averaged(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""
    size, width = codebooks[0].shape
    names = [f"s{i}" for i in range(width)]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS, size, width), np.int64), np.zeros((PARTS, size), np.int64)
        for trees in (row for b in batches for row in b.column("trees")):
            for p, tree in enumerate(trees):
                _, s, c = MetricTree.load(tree.as_py()).assign(codebooks[p])
                sums[p] += s
                counts[p] += c
        place = [pa.array(a, pa.int32()) for a in (np.repeat(np.arange(PARTS), size), np.tile(np.arange(size), PARTS))]
        columns = [*place, pa.array(counts.ravel()), *(pa.array(sums[:, :, i].ravel()) for i in range(width))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", *names])

    found = blocks.mapInArrow(total, "part int, entry int, n long, " + ", ".join(f"{n} long" for n in names))
    new = [c.copy() for c in codebooks]
    for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(n).alias(n) for n in names)).collect():  # PARTS x ENTRIES rows
        if r["n"]:
            new[r["part"]][r["entry"]] = [r[n] // r["n"] for n in names]
    return new


def encode_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    Components are rounded down to whole numbers of 1/1024 and vectors cut into four
    equal parts. Each part's codebook begins with those of the 256 smallest vec_ids and is
    averaged four times. ``code`` holds the nearest entry of each part as two
    hexadecimal digits, ``error`` the squared distances to them, and ``label_error`` the errors
    of all vectors with the same label; null labels count as one. codebooks_sha256 is the
    digest of all entries, by part, entry and position.

    Vectors that are null or hold null or non-finite components are left out. A shorter
    vector counts as if it ended in zeros, and so does a width that isn't a multiple of four.
    Components beyond 32768 count as that. Repeated rows are encoded each; rows
    without vec_id too, but they come last in the first codebook. An empty table gives no rows.
    """
    work_root(spark)
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    real = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), v.alias("embedding")).where(F.coalesce(finite, F.lit(False)))
    width = max(1, -(-(real.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS))
    first = real.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    schema = "vec_id long, label string, code string, error long"
    if not first:
        return spark.createDataFrame([], f"{schema}, label_error long, codebooks_sha256 string").drop("label")
    codebooks = list(_whole_parts(pa.chunked_array([pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))]), width))
    blocks = stored(_tree_blocks(real, width), "vector_trees")
    for _ in range(ROUNDS):
        codebooks = _averaged(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(len(b))):
            ids, labels = batch.column("ids")[0].values, batch.column("labels")[0].values
            codes, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
            for p, data in enumerate(batch.column("trees")[0]):
                tree = MetricTree.load(data.as_py())
                nearest = tree.assign(codebooks[p])[0]
                codes[tree.order, p] = nearest
                error[tree.order] += ((tree.points - codebooks[p][nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    coded = stored(blocks.mapInArrow(encode, schema), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
