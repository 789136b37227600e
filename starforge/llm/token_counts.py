"""Counting tokens with a finite-state transducer compiled from the merges.

The BPE tokens of a word can be found from left to right: the last token of each
beginning of the word is the one that may stand behind the last token of the
beginning before it. What that decision needs is bounded, so it makes a state, and
each transition emits by how many tokens the count changes. States are compiled
when a text first leads to them.

All distinct words of a batch run side by side. Words longer than a chunk are cut.
Each chunk gets a map from the states it may begin in to the state it ends in and the
tokens it emits. These are the start state and all states that the chunk before may end
in, of which there are few. A parallel prefix scan composes the maps of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.arrays import offsets_of, row_sums, slices_by_bytes, text_bytes
from starforge.llm.bpe import BATCH_BYTES
from starforge.llm.words import WordTokenizer, word_tokenizer

CHUNK = 48
#: A larger table is dropped between two batches and compiled anew.
MAX_STATES = 100_000
NEVER = 1 << 40
SYMBOLS = 512  # a byte within a word, or 256 + a word's last byte


class TokenCounter:
    """The transducer of one tokenizer."""

    def __init__(self, tokenizer: WordTokenizer):
        self.tokenizer = tokenizer
        vocab = tokenizer.vocab
        self.merge = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(tokenizer.merges)}
        self.parts = {t: (a, b, rank) for (a, b), (rank, t) in self.merge.items()}
        symbols = {int(t): (s,) for s, t in enumerate([*tokenizer.inner, *tokenizer.final])}
        whole = set(symbols) - set(self.parts)
        for (a, b), (rank, t) in self.merge.items():
            symbols[t] = symbols[a] + symbols[b]
            if a in whole and b in whole and self._meet(a, b, rank):
                whole.add(t)
        self.child: dict[int, int] = {}
        self.token = [-1]
        for t in whole:
            node = 0
            for s in symbols[t]:
                node = self.child.setdefault(node * SYMBOLS + s, len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
            self.token[node] = t
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states. State 0 is the start of a word."""
        self.follows: dict[tuple[int, int], bool] = {}
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.keys = np.array([np.iinfo(np.int64).max])
        self.next = np.zeros(1, np.int32)
        self.emit = np.zeros(1, np.int32)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """From a token's first (0) or last (1) symbol up: the parts it was merged from, each with the rank that ended it."""
        edge, rank = [], NEVER
        while token in self.parts:
            edge.append((token, rank))
            rank, token = self.parts[token][2], self.parts[token][side]
        return [(token, rank), *reversed(edge)]

    def _meet(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge across the border of two tokens comes before they are whole.

        With ``before``, the merge of the two tokens themselves has that rank.
        """
        i = j = 0
        a, b = self._edge(left, 1), self._edge(right, 0)
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.merge.get((x, y), (NEVER,))[0]
            if x_ends == y_ends == NEVER:
                return rank == before
            if rank < x_ends and rank <= y_ends:
                return False
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the count for one symbol.

        A state lists the places a later token may start at: the node of the
        vocabulary's trie that the text since there leads to, the last token before
        it, and how many tokens the count has gained since.
        """
        last = None
        alive = []
        for node, before, gained in self.states[state]:
            node = self.child.get(node * SYMBOLS + symbol)
            if node is None:
                continue
            alive.append((node, before, gained))
            token = self.token[node]
            if last is None and token >= 0:
                fits = before < 0 or self.follows.get((before, token))
                if fits is None:
                    fits = self.follows[before, token] = self._meet(before, token)
                if fits:
                    last, change = token, 1 - gained
        if symbol >= 256:
            return 0, change
        key = (*((n, b, g + change) for n, b, g in alive), (0, last, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], change

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state.astype(np.int64) * SYMBOLS + symbol
        at = np.searchsorted(self.keys, key)
        missing = self.keys[at] != key
        if missing.any():
            new = np.unique(key[missing])
            made = np.array([self._compile(*divmod(k, SYMBOLS)) for k in new.tolist()], np.int32)
            place = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, place, new)
            self.next = np.insert(self.next, place, made[:, 0])
            self.emit = np.insert(self.emit, place, made[:, 1])
            at = np.searchsorted(self.keys, key)
        return self.next[at], self.emit[at]

    def _run(self, symbols: np.ndarray, begin: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last state and count of each chunk from the given first state."""
        order = np.argsort(-length, kind="stable")
        begin, state = begin[order], state[order]
        count = np.zeros(len(begin), np.int64)
        for i, lanes in enumerate(np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), "right")):
            state[:lanes], emitted = self._step(state[:lanes], symbols[begin[:lanes] + i])
            count[:lanes] += emitted
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def count_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of every word."""
        lengths = np.diff(offsets)
        symbols = data.astype(np.int64)
        symbols[offsets[1:][lengths > 0] - 1] += 256
        chunks = -(-lengths // CHUNK)
        first = offsets_of(chunks)
        word = np.repeat(np.arange(len(lengths)), chunks)
        nth = np.arange(len(word)) - first[word]
        begin = offsets[:-1][word] + nth * CHUNK
        length = np.minimum(CHUNK, offsets[1:][word] - begin)
        # each entry of the maps: chunk, first state, last state and count
        key, end, count = np.arange(len(word)) << 32, *self._run(symbols, begin, length, np.zeros(len(word), np.int32))
        goes_on = np.append(word[1:] == word[:-1], False)[: len(word)]
        follows = lambda key, end: np.where(goes_on[key >> 32], ((key >> 32) + 1) << 32 | end, -1)
        new = follows(key, end)
        while len(new := new[new >= 0]) and len(new := np.setdiff1d(new, key)):
            at = new >> 32
            ends, counts = self._run(symbols, begin[at], length[at], (new & 0xFFFFFFFF).astype(np.int32))
            key, end, count = np.append(key, new), np.append(end, ends), np.append(count, counts)
            new = follows(new, ends)
        # join each entry with the one that follows it, then with the joined ones, twice as far each time
        order = np.argsort(key)
        key, end, count = key[order], end[order], np.append(count[order], 0)
        after = follows(key, end)
        after = np.append(np.where(after < 0, len(key), np.searchsorted(key, after)), len(key))
        while (after < len(key)).any():
            count, after = count + count[after], after[after]
        return np.where(chunks > 0, count[np.searchsorted(key, first[:-1] << 32)], 0)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; a null one has none."""
        if len(self.states) > MAX_STATES:
            self.reset()
        words = self.tokenizer.split(texts)
        counts = np.append(self.count_words(words.data, words.offsets), 1)  # the last is for special tokens
        return row_sums(counts[np.maximum(words.codes, -1)], words.text_offsets)


@lru_cache(maxsize=2)
def token_counter(content: str) -> TokenCounter:
    """The transducer, kept by each Python worker."""
    return TokenCounter(word_tokenizer(content))


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every whole text.

    Counts are those of the tokenizer without begin, end or other added tokens;
    special strings in a text are one token each. A null or empty text has 0
    bytes and 0 tokens. Rows with the same doc_id are counted each, other columns
    are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(content.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                tokens = counter.count(part.column("text"))
                size = np.diff(text_bytes(part.column("text"))[1])
                columns = [part.column("doc_id"), pa.array(size), pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
