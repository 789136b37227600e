"""Ranked lexical search with a tree of documents.

Only terms that some item holds matter. Each document becomes a short vector of
these terms, the most frequent first, and documents whose vectors begin alike
share a path of a tree. Every node knows the largest count of each term and the
smallest length penalty below it, which bounds the score of all its documents.
For each item the tree is searched depth first, best bound first, and a branch
whose bound is under the score of the last place so far is left out whole.

Tables of documents of any size are searched in parts: each task builds the trees
of its own documents and returns its best ones for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.session import stored, work_root

#: Item texts that are searched for in one pass over the documents.
PASS_BYTES = 1 << 18
#: Documents of one tree, fewer if the items hold very many terms: terms times documents stay below CELLS.
TREE_DOCS, CELLS = 2048, 1 << 24
#: Documents that are scored without looking for branches among them.
LEAF = 16
SPLIT_BYTES = 1 << 20
#: Digits, letters in lower case and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size unless one term is longer."""
    raw = (text or "").encode().translate(TERM_BYTES)
    start = 0
    while start < len(raw):
        stop = raw.find(b" ", start + SPLIT_BYTES)
        stop = len(raw) if stop < 0 else stop
        yield raw[start:stop].split()
        start = stop


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; grows with its count and falls with the penalty."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class DocumentTree:
    """Documents that share the beginnings of their term vectors.

    ``paths`` lists each document's terms as ascending numbers, the most
    frequent term having the smallest. Nodes are numbered so that each comes after
    its parent; one with a single branch is joined with it.
    """

    def __init__(self, paths: list[list[int]], counts: list[list[int]], m: np.ndarray, ids: list, terms: int, leaf: int = LEAF):
        order = sorted(range(len(paths)), key=paths.__getitem__)
        paths = [paths[i] for i in order]
        self.ids = [ids[i] for i in order]
        self.m = m[order]
        row = np.repeat(np.arange(len(paths)), [len(p) for p in paths])
        self.tf = np.zeros((len(paths), terms), np.int64)
        self.tf[row, [t for p in paths for t in p]] = [c for i in order for c in counts[i]]
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        parents = self._grow(paths, leaf)
        most = np.zeros((len(parents), terms), np.int64)
        least = np.full(len(parents), np.iinfo(np.int64).max)
        for node in range(len(parents) - 1, -1, -1):
            if not self.children[node]:
                low, high = self.spans[node]
                most[node], least[node] = self.tf[low:high].max(axis=0), self.m[low:high].min()
            if node:
                np.maximum(most[parents[node]], most[node], out=most[parents[node]])
                least[parents[node]] = min(least[parents[node]], least[node])
        self.most = impact(most, least[:, None]).T.copy()

    def _grow(self, paths: list[list[int]], leaf: int) -> list[int]:
        parents, todo = [], [(0, len(paths), 0, 0)]
        while todo:
            low, high, depth, parent = todo.pop()
            node = len(parents)
            parents.append(parent)
            self.spans.append((low, high))
            self.children.append([])
            if node:
                self.children[parent].append(node)
            first, last = paths[low], paths[high - 1]
            if high - low <= leaf or first == last:
                continue
            while depth < len(first) and first[depth] == last[depth]:
                depth += 1
            term = [p[depth] if depth < len(p) else -1 for p in paths[low:high]]
            cuts = [low, *(low + i for i in range(1, len(term)) if term[i] != term[i - 1]), high]
            todo += [(a, b, depth, node) for a, b in zip(cuts, cuts[1:])]
        return parents

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """The k best of ``best`` and the tree's documents, as (-score, no id, id) in order."""
        bounds = (weights @ self.most[terms]).tolist()
        todo = [0]
        while todo:
            node = todo.pop()
            least = -best[-1][0] if len(best) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.spans[node]
            scores = impact(self.tf[low:high, terms], self.m[low:high, None]) @ weights
            found = [(-int(scores[i]), self.ids[low + i] is None, self.ids[low + i]) for i in np.flatnonzero(scores >= least)]
            if found:
                best = sorted(best + found, key=lambda f: (f[0], f[1], f[2] or 0))[:k]
        return best


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), terms and counts (those of the vocabulary) of each document with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                n, seen = 0, Counter()
                for part in terms_of(text.as_py()):
                    n += len(part)
                    seen.update(map(number, part))
                seen.pop(None, None)
                sizes.append(n)
                terms.append(list(seen))
                counts.append(list(seen.values()))
            numbers = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, numbers), pa.array(counts, numbers)], ["doc_id", "n", "terms", "counts"]
            )

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return found.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _search(docs: DataFrame, items: list[Counter], k: int) -> DataFrame | None:
    """item (its place in the list), doc_id and score of the best documents of each task."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    vectors = stored(term_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    # as many rows as the items have terms
    frequent = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().orderBy(F.desc("count"), "term").collect()
    place = np.zeros(len(vocabulary), np.int64)
    place[[r["term"] for r in frequent]] = np.arange(len(frequent))
    weight = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1))) for r in frequent}
    queries = []
    for item in items:
        own = [vocabulary[t] for t in item if vocabulary[t] in weight]
        queries.append((place[own], np.array([weight[vocabulary[t]] * c for t, c in item.items() if vocabulary[t] in weight], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((place, queries))
    rows = max(LEAF, min(TREE_DOCS, CELLS // max(1, len(frequent))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries]
        for part in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
            paths, counts = [], []
            for terms, own in zip(part.column("terms"), part.column("counts")):
                order = np.argsort(path := place[terms.values.to_numpy()])
                paths.append(path[order].tolist())
                counts.append(own.values.to_numpy()[order].tolist())
            tree = DocumentTree(paths, counts, part.column("m").to_numpy(), part.column("doc_id").to_pylist(), len(frequent), LEAF)
            best = [tree.search(*query, found, k) if len(query[0]) else [] for query, found in zip(queries, best)]
        out = [(i, doc, -score) for i, found in enumerate(best) for score, _, doc in found]
        columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, [pa.int32(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    penalty = F.expr(f"75 + (25 * n * {n_docs}L) div {n_terms}L").alias("m")
    return vectors.select("doc_id", penalty, "terms", "counts").mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id and score.

    ``items`` has item_id and text. Terms are runs of ASCII letters and digits and of
    all characters beyond ASCII, with A-Z in lower case. A document's score sums,
    over the item's terms with repeats, weight * (10^9 tf div (1000 tf + 12 m)): tf
    counts the term in the document, weight is floor(1000 ln((2 N + 2) / (2 df + 1))) for a
    term that df of N documents hold, and m is 75 plus 25 times the document's length
    divided by the mean length. Documents without terms, null texts included, do
    not count.

    Equal scores go by doc_id, rows without one last. Only scores above 0 are
    returned, so an item without known terms has no rows. Repeated rows of
    documents are ranked each; a repeated row of items is searched once, and texts that
    share an item_id have a ranking each. Other columns are left out.
    """
    work_root(spark)
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        found = _search(docs, [Counter(t for part in terms_of(r["text"]) for t in part) for r in own], k) if own else None
        if found is None:
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], "item int, item_id long")
        ranked = ranked.union(top.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
