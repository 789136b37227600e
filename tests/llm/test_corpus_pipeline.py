"""The corpus pipeline on a small made-up corpus with odd rows and clashing column names."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, keep string, label int, score double, fingerprint string, component_id long, starts int"
INSULTS = ["zorkface", "blatherskite", "grumbleton"]  # made up for the test


def write_tables(spark, folder, rows, labels):
    extra = (None, None, 0.5, "x", 1, None)
    docs = spark.createDataFrame([(i, t, *extra) for i, t in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def results(spark, folder, docs):
    """The documents after each stage, as lists of rows."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
        docs = after.checkpoint()
        out[name] = docs.collect()
    return out


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b + c for a in ("lo", "mi", "ta", "ren") for b in ("ka", "vel", "dor", "nim") for c in ("", "s", "ta")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: prose(80) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] += " " + " ".join(rng.sample(INSULTS, 2))
    passage, line = prose(90), "A line that two documents share"
    texts |= {301: prose(60) + " " + passage, 302: prose(60) + " " + passage}
    texts |= {311: f"{prose(60)}\n{line}", 312: f"{line}\n{prose(60)}", 321: texts[1], 330: None, 331: "", 332: " \n "}
    rows = [*texts.items(), (None, prose(40)), (303, prose(50)), (303, prose(50))]
    docs = write_tables(spark, tmp_path, rows, [(i, int(i in toxic)) for i in range(200)] + [(None, 1), (301, None)])
    found = results(spark, str(tmp_path), docs)

    ids = {name: [r["doc_id"] for r in rows] for name, rows in found.items()}
    assert sorted(ids["toxicity"], key=str) == sorted((i for i, _ in rows if i not in toxic), key=str)
    lines = {r["doc_id"]: r["text"] for r in found["line_dedup"]}
    assert line in lines[311] and line not in lines[312] and len(found["line_dedup"]) == len(found["toxicity"])
    # a copy of document 1 has lost its only line, so it goes with the texts without words
    assert lines[321] == "" and lines[330] is None
    gone = set(ids["line_dedup"]) - set(ids["near_duplicates"])
    assert gone == {330, 331, 332} and ids["near_duplicates"].count(303) == 2 and None in ids["near_duplicates"]
    cut = {r["doc_id"]: r["text"] for r in found["passage_dedup"]}
    assert all(passage[5:-5] in lines[i] and passage[5:-5] not in cut[i] and len(cut[i]) > 200 for i in (301, 302))
    assert cut[2] == texts[2]
    assert set(ids["packing"]) == set(ids["passage_dedup"]) and len(found["packing"]) == len(found["passage_dedup"])


def test_a_repeated_row_stays_once_with_its_text(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(100))
    one, two, three, four = (prose() for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (None, three), (4, four), (4, prose())]
    docs = write_tables(spark, tmp_path, rows, [])
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near_duplicates"](spark, docs, str(tmp_path)).checkpoint()
    kept = [(r["doc_id"], r["text"]) for r in stages["passage_dedup"](spark, single, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (3, three), *rows[6:]], key=str)


def test_toxic_rows_go_by_their_own_text(spark, tmp_path):
    rng = random.Random(10)
    prose = lambda: " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(40))
    rows = [(i, prose() + (" " + " ".join(rng.sample(INSULTS, 2)) if i % 5 == 0 else "")) for i in range(200)]
    clean, toxic = prose(), f"{prose()} {' '.join(INSULTS)}"
    docs = write_tables(spark, tmp_path, [*rows, (None, toxic), (None, clean), (900, toxic), (900, clean)], [(i, int(i % 5 == 0)) for i in range(200)])
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id is null or doc_id = 900").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(None, clean), (900, clean)], key=str)


def test_an_empty_corpus_gives_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_columns_of_any_name(spark, data_root):
    names = ["_id", "_a", "_b", "count", "keep", "starts", "component", "score"]
    rows = [(i, f"A text of its own, number {i}, with {i * i} and {i ** 3}.", *names) for i in range(8)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        if name == "packing":
            assert after.count() == 8
            break
        assert after.columns == docs.columns, name
        kept = after.collect()
        assert {r["doc_id"] for r in kept} == set(range(8)) and all(tuple(r)[2:] == tuple(names) for r in kept), name
        docs = after
