"""Removing passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere
else. Suffix arrays find these strings. One array over a corpus would not fit a
machine, so passages that may be equal are brought together first: the smallest
hash of the short strings within a window of ``length`` bytes depends on the
window only, so equal windows have equal hashes. Windows whose hash stands alone
have no equal and go no further. The others are dealt out by hash, and each task
sorts the suffixes of what it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrays import offsets_of, slices_by_bytes, text_bytes
from starforge.llm.suffixes import repeated_starts
from starforge.session import work_root

#: Bytes of text that are hashed at once, and whose suffixes are sorted at once.
HASH_BYTES, SORT_BYTES = 8_000_000, 2_000_000
#: Passages that may share a group; a larger group is dealt out by longer strings.
GROUP_PASSAGES = 4_000
BORDER = 0xFF  # never occurs in UTF-8
PASSAGE = "key long, a long, b long, start int, twice boolean, passage binary"


def window_hashes(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes, the smallest hash of the ``gram``-byte strings in it.

    Also tells whether the window begins with a string of that hash.
    """
    out, leads = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    step = 1 << 18
    for begin in range(0, len(data) - length + 1, step):
        value = data[begin : begin + step + length - 1].astype(np.uint64) + np.uint64(1)
        factor, have = np.uint64(0x9E3779B97F4A7C15), 1
        powers = {1: factor}
        parts = {1: value}
        while 2 * have <= gram:
            parts[2 * have] = parts[have][:-have] * powers[have] + parts[have][have:]
            powers[2 * have] = np.uint64(int(powers[have]) ** 2 % 2**64)
            have *= 2
        value, rest = parts[have], gram - have
        while rest:  # lengths that are no power of two are joined from such parts
            piece = 1 << (rest.bit_length() - 1)
            size = len(value) - piece
            value = value[:size] * powers[piece] + parts[piece][have : have + size]
            have, rest = have + piece, rest - piece
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        strings = value
        width, have = length - gram + 1, 1
        while 2 * have <= width:
            value = np.minimum(value[:-have], value[have:])
            have *= 2
        if width > have:
            value = np.minimum(value[: have - width], value[width - have :])
        out.append(value)
        leads.append(value == strings[: len(value)])
    return np.concatenate(out), np.concatenate(leads)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one hash: row, hash, start in the row and number of windows of each run.

    The last array tells which runs may hold equal windows themselves: those where
    the hash stays the same although its string has left the window.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows, leads = window_hashes(data, length, gram)
    row = row[: len(windows)]
    inside = np.arange(len(windows)) + length <= offsets[1:][row]
    place = np.flatnonzero(inside)
    windows, leads, row = windows[place], leads[place], row[place]
    new = np.ones(len(place), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    start = place[first] - offsets[:-1][row[first]]
    leads[:-1] &= ~new[1:]
    leads[-1:] = False
    again = np.add.reduceat(leads, first, dtype=np.int64) > 0 if len(first) else leads
    return row[first], windows[first].view(np.int64), start, np.diff(first, append=len(place)), again


def _runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", HASH_BYTES):
                row, key, start, windows, again = window_runs(*text_bytes(part.column("text")), length, gram)
                row = pa.array(row)
                columns = [*(part.column(c).take(row) for c in ("a", "b", "doc_id")), pa.array(key), pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "doc_id", "key", "start", "windows", "again"])

    return docs.mapInArrow(find, "a long, b long, doc_id long, key long, start int, windows int, again boolean")


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """Cut each text's passages out; neighbouring runs that go to one group stay together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, text, twice, runs in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text", "twice", "runs"))):
                raw, spans = text.encode(), []
                for run in runs:
                    if spans and spans[-1][0] == run["key"] and spans[-1][2] == run["start"]:
                        spans[-1][2] += run["windows"]
                    else:
                        spans.append([run["key"], run["start"], run["start"] + run["windows"]])
                rows += [(key, a, b, start, twice, raw[start : stop + length - 1]) for key, start, stop in spans]
            names = ["key", "a", "b", "start", "twice", "passage"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names)

    return texts.mapInArrow(cut, PASSAGE)


def _deal_again(passages: DataFrame, length: int, gram: int) -> DataFrame:
    """Passages cut anew by the hashes of longer strings; those without a partner go."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = b"".join(batch.column("passage").to_pylist())
            offsets = offsets_of(np.array([len(p) for p in batch.column("passage").to_pylist()], np.int64))
            row, key, start, windows, again = window_runs(np.frombuffer(data, np.uint8), offsets, length, gram)
            at = (offsets[:-1][row] + start).tolist()
            pieces = [data[i : i + n + length - 1] for i, n in zip(at, windows.tolist())]
            own = [batch.column(c).take(pa.array(row)) for c in ("a", "b", "start", "twice")]
            start = pa.array(own[2].to_numpy() + start, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), own[0], own[1], start, own[3], pa.array(pieces, pa.binary()), pa.array(again)],
                ["key", "a", "b", "start", "twice", "passage", "again"],
            )

    dealt = passages.mapInArrow(cut, PASSAGE + ", again boolean").checkpoint()
    same = ["key"]
    if gram == length:  # each hash is that of one window, whose bytes tell whether it is repeated
        dealt, same = dealt.withColumn("window", F.substring("passage", 1, length)), ["key", "window"]
    met = dealt.groupBy(*same).agg(F.sum(F.expr("if(twice or again, 2, 1)")).alias("n")).where("n > 1").select(*same)
    return dealt.join(met, same).select(passages.columns)


def _repeated_windows(passages: DataFrame, length: int) -> DataFrame:
    """Ranges of windows (a, b, start, stop) that begin with a repeated string, by suffix arrays."""

    def sort(rows: pa.Table) -> pa.RecordBatch:
        twice = rows.column("twice").to_numpy()
        pick = np.repeat(np.arange(len(rows)), 1 + twice)  # a copied text stands for itself and a copy
        parts = rows.column("passage").to_pylist()
        text = np.frombuffer(b"".join(parts[i] + bytes([BORDER]) for i in pick.tolist()), np.uint8)
        offsets = offsets_of(np.array([len(parts[i]) + 1 for i in pick.tolist()], np.int64))
        row = np.repeat(np.arange(len(pick)), np.diff(offsets))
        left = offsets[1:][row] - 1 - np.arange(len(text))
        found = np.flatnonzero(repeated_starts(text, left, length))
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (row[found[1:]] != row[found[:-1]])
        first = np.flatnonzero(new)
        where, count = row[found[first]], np.diff(first, append=len(found))
        start = rows.column("start").to_numpy()[pick[where]] + found[first] - offsets[:-1][where]
        own = pa.array(pick[where])
        columns = [rows.column(c).combine_chunks().take(own) for c in ("a", "b")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start, pa.int32()), pa.array(start + count, pa.int32())], ["a", "b", "start", "stop"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            key = batch.column("key").to_numpy()
            for begin, stop in zip(cuts := [0, *(np.flatnonzero(np.diff(key)) + 1).tolist()], [*cuts[1:], len(key)]):
                part = batch.slice(begin, stop - begin)
                if size > SORT_BYTES and held[-1].column("key")[-1].as_py() != key[begin]:  # only whole groups are sorted
                    yield sort(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(part)
                size += part.column("passage").nbytes
        if size:
            yield sort(pa.Table.from_batches(held))

    return passages.repartition("key").sortWithinPartitions("key").mapInArrow(find, "a long, b long, start int, stop int")


def repeated_passages(
    spark: SparkSession, docs: DataFrame, length: int = 400, group_passages: int = GROUP_PASSAGES
) -> DataFrame:
    """Windows of ``length`` bytes that start in several places, for each different text.

    Returns a and b (two hashes of the text) and starts, sorted ranges of window
    starts. Texts without such a window are left out.
    """
    work_root(spark)
    texts = docs.select(
        F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
    ).where(F.octet_length("text") >= length)
    # equal texts meet here and go on as one with a number of copies
    gram = min(64, length)
    runs = _runs(texts, length, gram).groupBy("a", "b", "key", "start", "windows", "again").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc")
    )
    runs = runs.checkpoint()
    groups = runs.groupBy("key").agg(
        F.sum(F.expr("if(again, 2, copies)")).alias("n"), F.count("*").alias("passages"), F.min("a").alias("home")
    ).where("n > 1")
    shared = runs.join(groups, "key").checkpoint()
    # Runs that share a text go to that text's group, so that long passages stay in one piece.
    homes = shared.groupBy("home").agg(F.count("*").alias("at_home"))
    shared = shared.join(homes, "home").withColumn("key", F.when(F.col("at_home") <= group_passages, F.col("home")).otherwise(F.col("key")))
    wanted = shared.groupBy("a", "b").agg(
        F.first("first_doc").alias("first_doc"), (F.first("copies") > 1).alias("twice"),
        F.sort_array(F.collect_list(F.struct("start", "windows", "key"))).alias("runs"),
    )
    passages = _passages(texts.join(wanted, ["a", "b"]).where("doc_id <=> first_doc").select("a", "b", "text", "twice", "runs"), length)
    found = None
    for gram in (256, 384, 400):
        gram = gram * length // 400
        large = shared.where(F.col("passages") > group_passages) if found is None else passages.groupBy("key").count().where(F.col("count") > group_passages)
        large = large.select("key").distinct()
        if large.isEmpty():
            break
        passages = passages.checkpoint()
        small = _repeated_windows(passages.join(large, "key", "left_anti"), length)
        found = small if found is None else found.union(small)
        passages = _deal_again(passages.join(large, "key", "left_semi"), length, gram)
        if gram == length:  # all windows left are equal to another one
            windows = F.octet_length("passage") - length + 1
            found = found.union(passages.select("a", "b", "start", (F.col("start") + windows).alias("stop")))
            passages = passages.limit(0)
    rest = _repeated_windows(passages, length)
    found = rest if found is None else found.union(rest)
    return found.groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("starts"))


def _cover(starts: list, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows, joined where they touch."""
    out: list[tuple[int, int]] = []
    for start, stop in ((r["start"], r["stop"] + length - 1) for r in (() if starts is None else starts)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _kept(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in spans for e in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_starts(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """Columns 0, 1, ... of the documents, whatever their names, and starts."""
    found = repeated_passages(spark, docs.select("doc_id", "text"), length)
    text = str(docs.columns.index("text"))
    own = docs.toDF(*map(str, range(len(docs.columns)))).withColumns({"a": F.xxhash64(text), "b": F.xxhash64(F.lit(1), text)})
    return own.join(found, ["a", "b"], "left").drop("a", "b")


def repeated_passage_report(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Spans are maximal runs of removed bytes; the digest is that of the bytes left.
    A null text counts as empty, repeated rows as copies, and texts shorter than
    ``length`` bytes lose nothing.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist()):
                raw, spans = (text.as_py() or "").encode(), _cover(starts, length)
                removed = sum(b - a for a, b in spans)
                rows.append((len(raw), removed, len(spans), hashlib.sha256(_kept(raw, spans)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_starts(spark, docs.select("doc_id", "text"), length).toDF("doc_id", "text", "starts").mapInArrow(report, schema)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents without repeated passages, with all their columns.

    A character that loses some of its bytes goes as a whole. A null text stays
    null, and a document whose text is repeated as a whole keeps an empty one.
    """

    @F.pandas_udf("string")
    def cut(text, starts):
        return text.combine(starts, lambda t, s: t if t is None or s is None or not len(s) else _kept(t.encode(), _cover(s, length)).decode(errors="ignore"))

    text = str(docs.columns.index("text"))
    left = F.when(F.col("starts").isNull(), F.col(text)).otherwise(cut(text, "starts"))
    return _with_starts(spark, docs, length).withColumn(text, left).drop("starts").toDF(*docs.columns)
