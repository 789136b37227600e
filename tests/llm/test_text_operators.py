"""Text operators against brute-force versions on small made-up corpora."""

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from starforge.llm import components, licenses, lines, repeats, simhash, toxicity
from starforge.llm.license_texts import APACHE_NOTICE, LONG_TEXTS, MIT, SHORT_TEXTS, long_texts
from starforge.llm.suffixes import repeated_starts, suffix_array

SCHEMA = "doc_id long, text string, keep string, line string"
SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_lines(spark):
    rng = random.Random(3)
    pool = ["A shared line, once", "a shared line, ONCE ", "  É accents stay", "é accents stay", "short", "x" * 40, "", "\x0ba line with odd ends\r"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 90)))) for i in range(40)] + [(50, None), (51, ""), (52, "\n")]
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected.append((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    docs = corpus(spark, rows)
    assert as_sorted(lines.repeated_line_report(docs)) == sorted(expected, key=repr)
    dropped = lines.drop_repeated_lines(docs)
    assert dropped.columns == docs.columns and dropped.where("text is null").count() == 1
    assert lines.repeated_line_report(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairwise", [32, 1])
def test_simhash_groups(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 99)}" for _ in range(400)]
    rows = [(i, " ".join(base[:j] + [f"W{i}"] + base[j:])) for i, j in enumerate(rng.choices(range(400), k=50))]
    rows += [(90, None), (91, "  "), (92, "one two"), (93, "One  TWO"), (94, rows[3][1])]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in rows:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    expected = sorted(((i, f"{prints[i]:016x}", group[i]) for i in prints), key=repr)
    docs = corpus(spark, rows)
    assert as_sorted(simhash.near_duplicate_groups(spark, docs)) == expected
    assert simhash.one_per_group(spark, docs).count() == len(set(group.values())) < len(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    got = dict(as_sorted(components.connected_components(spark, edges)))
    assert got == {i: 0 for i in range(101)} | {400: 400, 500: 400}


def test_suffix_array_by_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        letters = rng.choice([b"a", b"ab", b"abcdefgh", b"zyxwvutsrqponm"])
        parts = [bytes(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4)]
        parts += rng.choices(parts, k=2) + [bytes(sorted(parts[0], reverse=True))]
        text = b"".join(p + b"\xff" for p in parts)
        data = np.frombuffer(text, np.uint8)
        assert suffix_array(data, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        left = np.concatenate([np.arange(len(p), -1, -1) for p in parts])
        n = rng.randint(1, 12)
        found = defaultdict(list)
        for i in np.flatnonzero(left >= n):
            found[text[i : i + n]].append(i)
        expected = sorted(i for places in found.values() if len(places) > 1 for i in places)
        assert np.flatnonzero(repeated_starts(data, left, n)).tolist() == expected


@pytest.mark.parametrize("length, group", [(100, 4000), (100, 3), (1, 4000)])
def test_repeated_passages(spark, length, group, monkeypatch):
    monkeypatch.setattr(repeats.repeated_passages, "__defaults__", (400, group))
    rng = random.Random(6)
    base = "".join(rng.choices("abcdé ", k=500))
    rows = [(i, base[rng.randint(0, 200) : rng.randint(250, 500)] + "".join(rng.choices("xyz", k=30)) + base[: rng.randint(0, 150)]) for i in range(25)]
    rows += [(100, None), (101, ""), (102, base), (103, base), (104, "q" * 250), (105, "own " + "".join(rng.choices("klmn", k=200)))]
    counts = defaultdict(int)
    raw = [(i, (t or "").encode()) for i, t in rows]
    for _, b in raw:
        for at in range(len(b) - length + 1):
            counts[b[at : at + length]] += 1
    expected = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - length + 1):
            if counts[b[at : at + length]] > 1:
                gone[at : at + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    docs = corpus(spark, rows)
    assert as_sorted(repeats.repeated_passage_report(spark, docs, length)) == sorted(expected, key=repr)
    assert repeats.drop_repeated_passages(spark, docs, length).count() == len(rows)


def test_license_scan(spark):
    rows = [
        (1, "Copyright (c) 2020 A. Writer\n\n" + MIT.upper().replace("\n", " ")), (2, MIT.replace("sublicense", "sub-license") + "!"),
        (3, "Prose.\nlicensed under the APACHE licence, version 2.0\nMore"), (4, None), (5, ""), (6, MIT + " except on Sundays"),
    ]
    got = as_sorted(licenses.scan_licenses(corpus(spark, rows), licenses.known_licenses(spark)))
    assert got == [(1, "MIT", ["MIT"]), (2, "MIT", ["MIT"]), (3, None, ["Apache-2.0"]), (4, None, []), (5, None, []), (6, None, [])]


def test_whole_license_texts_and_official_notices(spark):
    whole = {name: f"{headings[-1]}\n\n{text}" for name, (text, headings) in SHORT_TEXTS.items() if not name.startswith("BSD")}
    whole |= {name: f"{headings[0]}\n\n{text}" for name, (text, headings) in SHORT_TEXTS.items() if name.startswith("BSD")}
    whole |= {name: next(text for other, text in long_texts() if other == name) for name in LONG_TEXTS}
    texts = [*whole.items(), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2019 A. Writer\n\n" + MIT)]
    # lines may break anywhere, also before each "copyright"
    texts += [(name, re.sub(r"(?i)\s+(?=copyright\b(?!\W*(\(c\)|[\[<]|\d)| owner\]))", "\n", text)) for name, text in whole.items()]
    notices = {
        "Apache-2.0": "# Copyright 2020 A. Writer\n#\n# " + APACHE_NOTICE.replace("\n", "\n# ") + "\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n",
        "GPL-3.0-or-later": "Prose.\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nMore.",
        "CC-BY-SA-4.0": "Prose.\nThis work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n\nint x;",
    }
    rows = [*enumerate(text for _, text in texts), *enumerate(notices.values(), 1000)]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(corpus(spark, rows), licenses.known_licenses(spark)).collect()}
    assert [(name, got[i]["license_id"]) for i, (name, _) in enumerate(texts)] == [(name, name) for name, _ in texts]
    assert [got[i]["notices"] for i in range(1000, 1000 + len(notices))] == [[name] for name in notices]


@pytest.mark.parametrize("line", ["Copyright Jane Doe 2019", "Copyright Joyent, Inc. and other Node contributors.", "Copyright <YEAR> <COPYRIGHT HOLDER>"])
def test_copyright_lines_do_not_change_a_license(spark, line):
    docs = corpus(spark, [(i, f"{line}\n\n{SHORT_TEXTS[name][0]}") for i, name in enumerate(["MIT", "ISC", "BSD-2-Clause"])])
    got = as_sorted(licenses.scan_licenses(docs, licenses.known_licenses(spark)).select("doc_id", "license_id"))
    assert got == [(0, "MIT"), (1, "ISC"), (2, "BSD-2-Clause")]


def test_license_scan_of_rows_without_or_with_one_id(spark):
    docs = corpus(spark, [(None, MIT), (None, "Prose."), (None, None), (1, MIT), (1, "Prose.")])
    got = as_sorted(licenses.scan_licenses(docs, licenses.known_licenses(spark)))
    assert got == sorted([(None, "MIT", ["MIT"]), (None, None, []), (None, None, []), (1, "MIT", ["MIT"]), (1, None, [])], key=repr)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(7)
    insults = ["zorkface", "blatherskite", "grumbleton", "muckspout"]  # made up for the test
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren", "su") for b in ("ka", "vel", "dor", "nim", "pas")]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = rng.choices(words, k=60)
        if toxic:
            text[rng.randint(0, 59)] = rng.choice(insults) + rng.choice(["", "s"])
            text[rng.randint(0, 59)] = rng.choice(insults)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = corpus(spark, rows + [(1000, None), (1001, ""), (None, "text")])
    truth = spark.createDataFrame([*labels, (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, docs, truth)
    scored = toxicity.score_toxicity(docs, model)
    kept = scored.where(toxicity.held_out("doc_id")).join(truth, "doc_id").where("toxic is not null").collect()
    assert len(kept) > 100 and sum(r["predicted"] == r["toxic"] for r in kept) >= 0.98 * len(kept)
    assert scored.count() == 903 and scored.where("score between 0 and 1").count() == 903
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(spark, docs, truth.limit(0))).where("predicted = 1").count() == 0


@pytest.mark.parametrize("before", ["Это текст на русском языке.\nВторая строка.", "これは日本語の文章です。\n二行目です。"])
def test_a_licence_behind_other_text_is_not_the_whole_text(spark, before):
    known = licenses.known_licenses(spark)
    docs = corpus(spark, [(1, f"{before}\nCopyright 2019 Jane Doe\n\n{MIT}"), (2, MIT)])
    found = {r["doc_id"]: r["license_id"] for r in licenses.scan_licenses(docs, known).collect()}
    assert found == {1: None, 2: "MIT"}


def test_licence_scan_of_very_many_blank_lines_and_of_nothing(spark):
    known = licenses.known_licenses(spark)
    docs = corpus(spark, [(1, "\n" * 100_000 + MIT), (2, "\n - " * 100_000)])
    started = time.monotonic()
    found = {r["doc_id"]: r["license_id"] for r in licenses.scan_licenses(docs, known).collect()}
    assert found == {1: "MIT", 2: None} and time.monotonic() - started < 60
    assert licenses.scan_licenses(docs.limit(0), known).count() == 0


def test_documents_may_have_any_other_columns(spark):
    names = ["_id", "_a", "_b", "a", "b", "id", "x", "y", "count", "fingerprint", "starts", "0", "keep"]
    long = " ".join(f"w{i * i}" for i in range(80))
    rows = [(1, "first:" + long, *names), (2, long + "second", *names), (3, "third text", *names), (4, "third text", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    single = simhash.one_per_group(spark, docs, max_distance=0)
    assert single.columns == docs.columns
    assert sorted(tuple(r) for r in single.collect()) == rows[:3]
    cut = repeats.drop_repeated_passages(spark, docs, 200)
    assert cut.columns == docs.columns
    left = {1: "first:", 2: "second", 3: "third text", 4: "third text"}
    assert sorted(tuple(r) for r in cut.collect()) == [(i, left[i], *names) for i, *_ in rows]


def test_text_operators_on_an_empty_table(spark):
    docs = corpus(spark, [(1, "x")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert repeats.repeated_passage_report(spark, docs).count() == 0
    assert simhash.near_duplicate_groups(spark, docs).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(spark, docs, labels)).count() == 0
