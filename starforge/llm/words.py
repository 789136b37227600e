"""Splitting texts into the distinct words a word-level BPE tokenizer encodes.

A tokenizer of this kind drops white space and never merges across it, so the
tokens of a text are those of its space-separated chunks in a row. Natural text
repeats most chunks; each distinct one of a batch is normalised and split once.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starforge.llm.arrays import offsets_of, take_rows, text_bytes

END = "</w>"
MARK = "\x00"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _normalized(text: str) -> str:
    """NFC in lower case; sigma has one lower-case form, wherever it stands."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _joined(strings: pa.Array) -> str:
    """All strings in one, each followed by the mark."""
    data, offsets = text_bytes(strings)
    out = np.zeros(len(data) + len(strings), np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(len(strings)), np.diff(offsets))] = data
    return out.tobytes().decode()


@dataclass(frozen=True)
class Words:
    """Texts as rows of distinct words.

    ``text_offsets`` and ``codes`` give each text's words; ``data`` and
    ``offsets`` hold the UTF-8 bytes of the distinct words. A code below zero is
    a special token: -1 - its id.
    """

    text_offsets: np.ndarray
    codes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """The vocabulary, merges and splitting rules of a tokenizer file's content."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model = parts["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("a BPE tokenizer with word ends is needed")
        self.vocab: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        steps = [n["type"] for n in parts["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"unknown normalizer: {steps}")
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(split)
        self.word_or_mark = regex.compile(f"{MARK}|" + split.replace("[^\\s", f"[^{MARK}\\s"))
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        letters = byte_characters()
        self.inner = np.array([self.vocab[c] for c in letters], np.int32)
        self.final = np.array([self.vocab[c + END] for c in letters], np.int32)

    def _odd_chunk(self, chunk: str) -> list[str | int]:
        """Words and special ids of a chunk that holds a special token or the mark."""
        out: list[str | int] = []
        at = 0
        for m in self.any_special.finditer(chunk):
            out += self.word.findall(_normalized(chunk[at : m.start()]))
            out.append(self.special[m[0]])
            at = m.end()
        return out + self.word.findall(_normalized(chunk[at:]))

    def split(self, texts: pa.Array) -> Words:
        """Distinct words of a batch of texts; a null text has none."""
        chunks = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        per_text = chunks.value_lengths().to_numpy(zero_copy_only=False)
        coded = chunks.flatten().dictionary_encode()
        chunk_codes = coded.indices.to_numpy(zero_copy_only=False)
        joined, special = _joined(coded.dictionary), {}
        if joined.count(MARK) > len(coded.dictionary) or self.any_special.search(joined):
            distinct = coded.dictionary.to_pylist()
            special = {i: self._odd_chunk(c) for i, c in enumerate(distinct) if MARK in c or self.any_special.search(c)}
            joined = "".join(("" if i in special else c) + MARK for i, c in enumerate(distinct))
        found = self.word_or_mark.findall(_normalized(joined))
        found.append(MARK)
        words = pa.array(found, pa.large_string()).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        dictionary = words.dictionary
        mark = codes[-1]
        ends = np.flatnonzero(codes == mark)[: len(coded.dictionary)]
        lengths = np.diff(ends, prepend=-1) - 1
        codes = codes[codes != mark]
        if special:
            codes, lengths, dictionary = self._insert(codes, lengths, dictionary, special)
        offsets = offsets_of(lengths)
        index, rows = take_rows(offsets, chunk_codes)
        data, word_offsets = text_bytes(dictionary)
        return Words(rows[offsets_of(per_text)], codes[index], data, word_offsets)

    @staticmethod
    def _insert(codes, lengths, dictionary, special):
        """Put the words of odd chunks in their places."""
        known = len(dictionary)
        more = {w: known + i for i, w in enumerate(dict.fromkeys(w for x in special.values() for w in x if isinstance(w, str)))}
        pieces, at, offsets = [], 0, offsets_of(lengths)
        for i, items in sorted(special.items()):
            pieces += [codes[at : offsets[i]], np.array([more[w] if isinstance(w, str) else -1 - w for w in items], np.int64)]
            at = offsets[i]
            lengths[i] = len(items)
        pieces.append(codes[at:])
        return np.concatenate(pieces), lengths, pa.concat_arrays([dictionary, pa.array(list(more), dictionary.type)])


@lru_cache(maxsize=2)
def word_tokenizer(content: str) -> WordTokenizer:
    """The parsed tokenizer, kept by each Python worker."""
    return WordTokenizer(content)
