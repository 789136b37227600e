"""BPE encoding and decoding in batched merge rounds.

The symbols of all distinct words of a batch lie in one flat array. A round
looks up the rank of each neighbouring pair by binary search over the sorted
keys of the merge list, finds each word's lowest rank, and merges that pair
wherever it stands in the word. Words without a known pair leave the rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.arrays import offsets_of, slices_by_bytes, take_rows
from starforge.llm.words import Words, WordTokenizer, word_tokenizer

NO_MERGE = np.int32(2**31 - 1)
#: Bytes of text that are encoded at once.
BATCH_BYTES = 8_000_000


class MergeTable:
    """Merges as sorted pair keys with their ranks, and the result of each rank."""

    def __init__(self, tokenizer: WordTokenizer):
        vocab = tokenizer.vocab
        self.tokenizer = tokenizer
        self.width = np.int64(max(vocab.values()) + 1)
        pairs = np.array([(vocab[a] * int(self.width) + vocab[b], vocab[a + b]) for a, b in tokenizer.merges], np.int64)
        order = np.argsort(pairs[:, 0], kind="stable")
        self.keys = np.append(pairs[order, 0], np.int64(2**62))
        self.ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = pairs[:, 1].astype(np.int32)
        names = {i: t for t, i in [*vocab.items(), *tokenizer.special.items()]}
        texts = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.name_offsets = offsets_of(np.array([len(t) + 1 for t in texts]))
        self.names = np.frombuffer(b" ".join(texts) + b" ", np.uint8)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, by binary search."""
        keys = left * self.width + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_MERGE)

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every word, flat, and their offsets."""
        lengths = np.diff(offsets)
        symbols = self.tokenizer.inner[data]
        last = offsets[1:][lengths > 0] - 1
        symbols[last] = self.tokenizer.final[data[last]]
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        stale = np.flatnonzero(word[1:] == word[:-1])
        done_words, done_symbols = [word[:0]], [symbols[:0]]
        while len(symbols):
            ranks[stale] = self.find(symbols[stale], symbols[stale + 1])
            starts = np.flatnonzero(word[1:] != word[:-1]) + 1
            starts = np.concatenate(([0], starts))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            busy = np.repeat(lowest != NO_MERGE, sizes)
            hit = _without_overlaps(np.flatnonzero((ranks == np.repeat(lowest, sizes)) & busy))
            if not busy.all():
                done_words.append(word[~busy])
                done_symbols.append(symbols[~busy])
            symbols[hit] = self.merged[ranks[hit]]
            ranks[hit] = NO_MERGE
            busy[hit + 1] = False
            at = (np.cumsum(busy, dtype=np.int32) - 1)[hit]
            keep = np.flatnonzero(busy)
            word, symbols, ranks = word[keep], symbols[keep], ranks[keep]
            # only pairs that hold a merged symbol have a new rank
            before = at[1:][at[1:] - 1 != at[:-1]] - 1 if len(at) else at
            stale = np.concatenate((at[:1][at[:1] > 0] - 1, before, at))
            stale = stale[stale + 1 < len(word)]
            same = word[stale] == word[stale + 1]
            stale = stale[same]
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], offsets_of(np.bincount(word, minlength=len(lengths)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every text, flat, and their offsets; a null text has none."""
        words: Words = self.tokenizer.split(texts)
        ids, offsets = self.encode_words(words.data, words.offsets)
        codes = words.codes
        if (special := codes < 0).any():
            used, codes = np.unique(codes[special], return_inverse=True), codes.copy()
            codes[special] = len(offsets) - 1 + used[1]
            ids = np.append(ids, -1 - used[0]).astype(np.int32)
            offsets = np.append(offsets, offsets[-1] + 1 + np.arange(len(used[0])))
        index, rows = take_rows(offsets, codes)
        return ids[index], rows[words.text_offsets]

    def decode(self, ids: np.ndarray) -> bytes:
        """Tokens joined by spaces, as a tokenizer without a decoder gives them."""
        return self.names[take_rows(self.name_offsets, ids)[0]].tobytes()[:-1]


def _without_overlaps(hit: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol (aaa), the 1st, 3rd, 5th ... of each run."""
    run = np.diff(hit, prepend=-2) != 1
    if run.all():
        return hit
    first = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
    return hit[(np.arange(len(hit)) - first) % 2 == 0]


@lru_cache(maxsize=2)
def merge_table(content: str) -> MergeTable:
    """The merge table, kept by each Python worker."""
    return MergeTable(word_tokenizer(content))


def map_encoded(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    schema: str,
    rows: Callable[[MergeTable, pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Encode (doc_id, text) and build rows from each part's ids and offsets.

    The file is read where the job is started and sent to the executors, so they
    need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(content.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                yield rows(table, part.column("doc_id"), *table.encode(part.column("text")))

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids array<int>.

    A null or empty text gives an empty list. Columns besides doc_id and text
    are left out; repeated rows are encoded each.
    """

    def rows(_, doc_id, ids, offsets):
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
        return pa.RecordBatch.from_arrays([doc_id, lists], ["doc_id", "ids"])

    return map_encoded(spark, docs, tokenizer_path, "doc_id long, ids array<int>", rows)


def decode_documents(spark: SparkSession, encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of (doc_id, ids): doc_id, text. A null or empty list gives an empty text."""
    with open(tokenizer_path, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(content.value)
        for batch in batches:
            texts = [table.decode(np.array(x, np.int64)).decode() if x else "" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document, the digests of its token ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256. Encoding and decoding share one pass, so ids
    never leave the task.
    """

    def rows(table, doc_id, ids, offsets):
        raw = memoryview(ids.astype("<u4")).cast("B")
        spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        columns = [
            doc_id,
            pa.array(np.diff(offsets)),
            pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in spans]),
            pa.array([hashlib.sha256(table.decode(ids[a:b])).hexdigest() for a, b in spans]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_encoded(spark, docs, tokenizer_path, schema, rows)
