"""Exact copies, lexical search and vector codes against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import copies, lexical, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, name string, level string, at int"


def corpus(spark, rows, parts=3):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], DOCS).repartition(parts)


def expected_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known, default=None)
        kept = ids.index(keep)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), at == kept, digest) for at, i in enumerate(ids)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [7, 4096])
def test_exact_copies(spark, monkeypatch, block):
    monkeypatch.setattr(copies, "BLOCK_BYTES", block)
    rng = random.Random(1)
    pool = ["", "A", "a", "É", "é", "same start " * 9, "same start " * 9 + "!", "SAME start " * 9, "same start " * 18]
    pool += ["".join(rng.choices("ab", k=rng.choice([6, 7, 8, 14, 15]))) for _ in range(20)]
    rows = [(i, rng.choice(pool)) for i in range(150)]
    rows += [(900, None), (900, None), (3, rows[3][1]), (3, "another text"), (None, "no id"), (None, "no id"), (None, "A"), (500, "long " * 30_000), (501, "LONG " * 30_000)]
    got = copies.exact_copies(spark, corpus(spark, rows))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_copies(rows)


def test_names_hold_across_tasks_that_share_a_block(spark):
    rows = [(i, "one text that most documents hold" if i % 4 else f"own text {i}") for i in range(4000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = copies.exact_copies(spark, corpus(spark, rows, 8))
        assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_copies(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_copies_of_nothing(spark):
    assert copies.exact_copies(spark, corpus(spark, [(1, "x")]).limit(0)).count() == 0


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def expected_ranking(docs, items, k):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n_docs, n_terms = len(terms), sum(c.total() for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in terms:
            m = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(LOWER))
                if c[t]
            )
            scores.append((-score, i is None, i or 0, i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("leaf, tree, bytes_a_pass", [(16, 2048, 1 << 18), (1, 40, 300)])
def test_ranked_search(spark, monkeypatch, leaf, tree, bytes_a_pass):
    monkeypatch.setattr(lexical, "LEAF", leaf)
    monkeypatch.setattr(lexical, "TREE_DOCS", tree)
    monkeypatch.setattr(lexical, "PASS_BYTES", bytes_a_pass)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Straße", "мир", "MiXed", "a1b2"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda most: "".join(w + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for w in rng.choices(words, weights, k=rng.randint(0, most)))
    docs = [(i, text(90)) for i in range(300)] + [(400 + i, "w1 w2 w3") for i in range(40)]
    docs += [(7, docs[7][1]), (None, "w5 w5 w6"), (901, None), (902, ""), (903, "...")]
    items = [(i, text(25)) for i in range(12)] + [(50, None), (51, ""), (52, "unknown terms"), (53, "w1 w1 W1 w2")]
    frame = spark.createDataFrame([(i, t, 5) for i, t in [*items, items[3]]], "item_id int, text string, rank int")
    got = lexical.rank_documents(spark, corpus(spark, docs), frame, 5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_ranking(docs, items, 5)


def test_terms_of_a_long_text_come_in_parts(monkeypatch):
    monkeypatch.setattr(lexical, "SPLIT_BYTES", 5)
    text = "One two-three  vier fünf " + "x" * 40 + " Z"
    parts = list(lexical.terms_of(text))
    assert len(parts) > 3
    assert [t.decode() for part in parts for t in part] == TERM.findall(text.translate(LOWER))


def test_search_of_nothing(spark):
    docs = corpus(spark, [(1, "x")])
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert lexical.rank_documents(spark, docs.limit(0), items).count() == 0
    assert lexical.rank_documents(spark, docs, items.limit(0)).count() == 0


def expected_codes(rows, entries):
    width = -(-max(len(v) for _, v, _ in rows) // 4)
    whole = np.zeros((len(rows), 4 * width), np.int64)
    for i, (_, v, _) in enumerate(rows):
        whole[i, : len(v)] = [max(-(1 << 25), min(1 << 25, math.floor(1024 * float(x)))) for x in v]
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    codes, error, books = np.zeros((len(rows), 4), np.uint8), np.zeros(len(rows), np.int64), []
    for p in range(4):
        own = whole[:, p * width : (p + 1) * width]
        book = own[order].copy()
        nearest = lambda: ((own[:, None] - book) ** 2).sum(axis=2)
        for _ in range(4):
            at = nearest().argmin(axis=1)
            for e in set(at.tolist()):
                book[e] = own[at == e].sum(axis=0) // (at == e).sum()
        codes[:, p] = nearest().argmin(axis=1)
        error += nearest().min(axis=1)
        books += book.ravel().tolist()
    of_label = Counter()
    for (_, _, label), e in zip(rows, error.tolist()):
        of_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return sorted((i, c.tobytes().hex(), int(e), of_label[label], digest) for (i, _, label), c, e in zip(rows, codes, error))


@pytest.mark.parametrize("block, leaf, entries", [(4096, 48, 256), (100, 2, 20)])
def test_vector_codes(spark, monkeypatch, block, leaf, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    monkeypatch.setattr(vector_codes, "LEAF", leaf)
    monkeypatch.setattr(vector_codes, "ENTRIES", entries)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 10))
    vectors = (centres[rng.integers(0, 15, 500)] + 0.05 * rng.normal(size=(500, 10))).astype(np.float32)
    vectors[100:140] = vectors[0]  # many equal rows
    vectors[200:260] = np.round(vectors[200:260])  # many ties
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows += [(600, [0.0] * 10, 1), (601, [1.0, -1.0], 1), (602, [], 2), (603, [1e30] + [0.5] * 9, 2)]
    odd = [(700, None, 1), (701, [None] * 10, 1), (702, [float("nan")] * 10, 1), (703, [float("inf")] * 10, 1)]
    frame = spark.createDataFrame([(i, v, k, "x") for i, v, k in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    got = vector_codes.encode_vectors(spark, frame.repartition(3))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == expected_codes(rows, entries)
    none = vector_codes.encode_vectors(spark, frame.where("vec_id >= 700"))
    assert none.columns == got.columns and none.count() == 0
