"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import (
    bpe,
    copies,
    lexical,
    licenses,
    lines,
    nearest,
    packing,
    repeats,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
    vector_links,
)
from starforge.session import prepare
from starforge.sources.tables import load


def word_tokenizer_path() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licenses.scan_licenses(load(prepare(spark), root, "documents"), licenses.known_licenses(spark))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with one label whose cosine is 0.93 or more."""
    return vector_links.near_duplicate_vectors(prepare(spark), load(spark, root, "embeddings"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(prepare(spark), load(spark, root, "documents"), word_tokenizer_path())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when all passages of 400 bytes that occur elsewhere go."""
    return repeats.repeated_passage_report(prepare(spark), load(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(prepare(spark), load(spark, root, "documents"), word_tokenizer_path())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 2 bits."""
    return simhash.near_duplicate_groups(prepare(spark), load(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because an earlier one holds them."""
    return lines.repeated_line_report(load(prepare(spark), root, "documents"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    vectors = load(prepare(spark), root, "embeddings")
    return nearest.nearest_neighbours(spark, vectors, vectors.where("vec_id % 50 = 0"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether it was kept apart for measuring."""
    docs = load(prepare(spark), root, "documents")
    model = toxicity.fit_toxicity(spark, docs, load(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def encode_decode_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(prepare(spark), load(spark, root, "documents"), word_tokenizer_path())


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with one text, A-Z and a-z taken as equal, and the row of each that stays."""
    return copies.exact_copies(prepare(spark), load(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see what training text comes close to it."""
    return lexical.rank_documents(prepare(spark), load(spark, root, "documents"), load(spark, root, "benchmark"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of four bytes for every embedding, and how much it loses."""
    return vector_codes.encode_vectors(prepare(spark), load(spark, root, "embeddings"))
