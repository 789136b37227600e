"""Vector operators against brute-force versions."""

import numpy as np

from starforge.llm import nearest, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_vectors(rng, groups=20, copies=12, width=16):
    centres = rng.normal(size=(groups, width))
    rows = (centres[:, None] + 0.12 * rng.normal(size=(groups, copies, width))).reshape(-1, width).astype(np.float32)
    return np.concatenate([rows, rows[:5], 3 * rows[5:8]])


ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, [float("inf")] + [1.0] * 15, 1)]


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "INTERVAL", 40)
    monkeypatch.setattr(vector_links, "LEAF", 8)
    x = made_vectors(np.random.default_rng(1))
    label = np.arange(len(x)) % 2
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    df = spark.createDataFrame([*rows, (9000, x[0].tolist(), None), *ODD], SCHEMA).repartition(4)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(linked, group, len(x)).min(axis=1)
    expected = {i: (int(n) - 1, int(g), g == i) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group))}
    expected |= {i: (0, i, True) for i in range(9000, 9006)}
    assert {r["vec_id"]: tuple(r)[1:] for r in vector_links.near_duplicate_vectors(spark, df).collect()} == expected
    assert vector_links.near_duplicate_vectors(spark, df.limit(0)).count() == 0


def test_nearest_neighbours_find_most_of_the_true_ones(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 100)
    x = made_vectors(np.random.default_rng(2))
    df = spark.createDataFrame([*((i, v.tolist(), 0) for i, v in enumerate(x)), *ODD], SCHEMA)
    got = nearest.nearest_neighbours(spark, df, df.where("vec_id % 10 = 0")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    queries = range(0, len(x), 10)
    for q in queries:
        score = unit @ unit[q]
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(score[r["vec_id"]] - r["score"]) < 1e-12 for r in own)
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        score[q] = -2
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert len(got) == 5 * len(queries) and hits >= 0.9 * 5 * len(queries)
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0)], SCHEMA)
    assert nearest.nearest_neighbours(spark, few, few.union(few)).count() == 2  # a repeated query is searched once
    assert [tuple(r)[:3] for r in nearest.nearest_neighbours(spark, few, few).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest.nearest_neighbours(spark, df.limit(0), df).count() == 0
