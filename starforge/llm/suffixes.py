"""Suffix arrays by two-stage sorting, in numpy.

Only suffixes smaller than their successor are sorted directly. All others follow
from one scan over the buckets of first bytes: a suffix that is larger than its
successor stands in its bucket in the order in which the scan meets that
successor.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a piece between two sorted suffixes; 7 symbols of 9 bits fill one key.
PIECE = 6


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that begins a byte later."""
    change = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.concatenate(([-1], change, [len(text) - 1])))
    rises = np.append(text[change] < text[change + 1], False)
    return np.repeat(rises, runs)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate(([1], 1 + np.cumsum(sorted_keys[1:] != sorted_keys[:-1])))
    return rank, int(rank[order[-1]])


def _sort_directly(text: np.ndarray, smaller: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the suffixes smaller than their successor, sorted by ``depth`` bytes at least."""
    chosen = np.flatnonzero(smaller)
    if not len(chosen):
        return chosen
    # Long stretches without such a suffix get more stops, each as far from the last one as in any equal text.
    gaps = np.diff(chosen, append=len(text))
    stops = (gaps - 1) // PIECE
    chain = np.repeat(chosen, stops + 1)
    first = np.cumsum(stops + 1) - stops - 1
    chain += PIECE * (np.arange(len(chain)) - np.repeat(first, stops + 1))
    length = np.diff(chain, append=len(text) + 1)
    # A piece ends with the first symbol of the next one, so no piece begins another.
    symbols = np.concatenate((text.astype(np.int64) << 1 | smaller, np.zeros(PIECE + 1, np.int64)))
    keys = np.zeros(len(chain), np.int64)
    for i in range(PIECE + 1):
        keys = keys << 9 | np.where(i <= length, symbols[chain + i], 0)
    rank, distinct = _ranks(keys)
    step = 1
    while distinct < len(chain):
        reach = np.append(chain, np.full(step, len(text) + depth))[step:]
        if (reach - chain).min() >= depth:
            break
        bits = distinct.bit_length()
        joined = 63 // bits  # ranks of so many pieces in a row fit one key
        later = np.append(rank, np.zeros(step * joined, np.int64))
        keys = rank.copy()
        for i in range(1, joined):
            keys = keys << bits | later[i * step : i * step + len(chain)]
        rank, distinct = _ranks(keys)
        step *= joined
    own = rank[first]
    return chosen[np.argsort(own, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array, sorted by their first ``depth`` bytes at least."""
    smaller = _smaller_than_next(text)
    direct = _sort_directly(text, smaller, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(text):
        waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        bucket = []
        while len(wave):  # runs of one byte lead back into the bucket
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        if len(before):
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for value, part in zip(first[np.concatenate(([0], cuts))], np.split(before, cuts)):
                waiting[value].append(part)
    return np.concatenate(out)


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Equal bytes from a and b on, counted up to ``most`` or a little more."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    common = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    at = 0
    while len(open_):
        x, y = a[open_] + at, b[open_] + at
        inside = np.maximum(x, y) < len(text)
        open_, x, y = open_[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        equal = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3).astype(np.int64)
        common[open_] = at + equal
        at += 8
        open_ = open_[(equal == 8) & (most[open_] > at)]
    return common


def repeated_starts(text: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position on also begin elsewhere in the text.

    ``left`` is how many bytes from a position on belong to its own part of the
    text. Common prefixes of neighbours in the suffix array decide. If a suffix
    and its neighbour are the next ones of a pair whose prefix is known, theirs is
    one byte shorter; only the others are compared.
    """
    order = suffix_array(text, length)
    if len(order) < 2:
        return np.zeros(len(text), bool)
    neighbour = np.empty(len(text), np.int64)
    neighbour[order[1:]] = order[:-1]
    neighbour[order[0]] = len(text)  # none
    follows = np.zeros(len(text), bool)
    real = neighbour[:-1] < len(text)
    follows[1:] = real & (neighbour[1:] == neighbour[:-1] + 1)
    follows[1:][real] &= text[:-1][real] == text[neighbour[:-1][real]]
    follows[1:] &= left[1:] < left[:-1]
    first = np.flatnonzero(~follows)
    common = _common_prefix(text, first, neighbour[first], left[first])
    run = np.diff(first, append=len(text))
    shared = np.repeat(common + first, run) - np.arange(len(text)) >= length
    shared &= left >= length
    out = shared.copy()
    out[neighbour[shared]] = True
    return out
