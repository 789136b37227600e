"""Encoding, counting and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starforge.llm import bpe, packing, token_counts

ODD_TEXTS = [
    "", None, "a", "aaaa aaaaaaa " + "a" * 300, "Hello<|endoftext|>World <|startoftext|><|ENDOFTEXT|> x",
    "don't 'tis we've'll !!'s it's", "ΣΑΣ ΟΔΟΣ", "é ́a a b　c\x85d \x1c\x1d x", "\x00a\x00 <|endoftext|>\x00 b",
    "日本語 テスト 12345 ½ ² ४५", "🙂🙂👍🏽 a_b__c", "İstanbul ǅ ﬁ", "  \n\t ", "<|endoftext", "th" * 3000, "the end " * 700,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = ["a", "ab", "th", "the", "ing", "é", "ñ", "!", "$", "1", "'s", " ", "<|endoftext|>", "日"]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected(path, texts):
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


def test_encoding_and_decoding_equal_the_library(spark, docs, path, expected):
    encoded = bpe.encode_documents(spark, docs, path)
    assert [r["ids"] for r in encoded.orderBy("doc_id").collect()] == expected[0]
    decoded = bpe.decode_documents(spark, encoded, path)
    assert [r["text"] for r in decoded.orderBy("doc_id").collect()] == expected[1]
    digests = bpe.encoding_digests(spark, docs, path).orderBy("doc_id").collect()
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    assert [tuple(r)[1:] for r in digests] == [(len(i), sha(np.array(i, "<u4").tobytes()), sha(t.encode())) for i, t in zip(*expected)]


def test_counts_equal_the_library(spark, docs, path, texts, expected):
    rows = token_counts.count_tokens(spark, docs, path, limit=500).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(len((t or "").encode()), len(i), len(i) > 500) for t, i in zip(texts, expected[0])]


@pytest.mark.parametrize("unit", ["a", "th", "ab", "aab", "lol", "é", "ha", "日", "x1", "the"])
def test_a_word_of_many_chunks_takes_few_rounds(path, monkeypatch, unit):
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    counter = token_counts.token_counter.__wrapped__(open(path, encoding="utf-8").read())
    library, runs, run = Tokenizer.from_file(path), [], counter._run
    monkeypatch.setattr(counter, "_run", lambda *args: runs.append(len(args[1])) or run(*args))
    texts = [unit * n for n in (1, 20, 4001)]
    got = counter.count(pa.array(texts)).tolist()
    assert got == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    chunks = sum(-(-len(t.encode()) // 7) for t in texts)
    assert len(runs) <= 25 and sum(runs) <= 25 * chunks


def test_packing_places_every_token_once(spark, docs, path, expected):
    placed = packing.pack_documents(spark, docs, path, capacity=128)
    rows = placed.collect()
    whole = [i + [0] for i in expected[0]]
    for doc, ids in enumerate(whole):
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 128))
        for r in own:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
    sequences = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(spark, docs, path, placed).collect()}
    assert sum(map(len, sequences.values())) == sum(map(len, whole)) and max(map(len, sequences.values())) <= 128
    for r in rows:
        assert sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == whole[r["doc_id"]][r["start"] : r["start"] + r["length"]]


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([1, 3, 7, 10, 30])
        counts = {rng.randint(1, capacity): rng.randint(0, 9) for _ in range(rng.randint(0, 8))}
        plan, sequences = packing.packing_plan(counts, capacity), {}
        for size, n in counts.items():
            for number in range(n):
                _, first, each, sequence, offset = [r for r in plan if r[0] == size and r[1] <= number][-1]
                sequences.setdefault(sequence + (number - first) // each, []).append((offset + (number - first) % each * size, size))
        for places in sequences.values():
            end = 0
            for offset, size in sorted(places):
                assert offset == end
                end += size
            assert end <= capacity


def test_empty_tables(spark, docs, path):
    none = docs.limit(0)
    assert bpe.encoding_digests(spark, none, path).count() == token_counts.count_tokens(spark, none, path).count() == 0
    assert packing.pack_documents(spark, none, path).count() == 0
