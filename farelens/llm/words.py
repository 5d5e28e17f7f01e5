"""Vectorised word hashing over Arrow text columns.

The texts of a whole Arrow batch are split into words and hashed with a few
numpy passes over the batch's bytes, so no Python code runs per word. Equal
words get equal 64-bit hashes in every task and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at once; bounds the temporary arrays whatever the text's length.
BLOCK = 1 << 20
#: Words of more bytes than this are hashed one by one.
LONG_WORD = 1 << 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_LOWER += np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK + LONG_WORD)
_INVERSES = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), BLOCK + LONG_WORD)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a batch of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offsets; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text, so that work arrays stay small.

    A longer text is a batch of its own. At least one batch comes for each one given.
    """
    for batch in batches:
        at, i = text_bytes(batch.column(column))[1], 0
        while True:
            j = max(i + 1, int(np.searchsorted(at, at[min(i, len(at) - 1)] + BLOCK, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
            if i >= batch.num_rows:
                break


def byte_set(chars: bytes, *, inverted: bool = False) -> np.ndarray:
    """Lookup table: is a byte one of ``chars`` (or, inverted, none of them)?"""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return ~table if inverted else table


_NOT_SPACE = byte_set(SPACES, inverted=True)


def split_words(column: pa.Array, inside: np.ndarray | None = None) -> Words:
    """Words of every text: runs of non-space bytes, A-Z taken as a-z.

    ``inside`` may mark, for each byte of the column, whether it belongs to a
    word, for callers with another idea of a word.
    """
    data, at = text_bytes(column)
    if inside is None:
        inside = _NOT_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, at), data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, by prefix sums of a polynomial modulo 2**64."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(starts, low + BLOCK, side="left"))
        s, e = starts[i:j], ends[i:j]
        high = min(int(e[-1]), int(low) + len(_POWERS) - 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_LOWER[data[low:high]] * _POWERS[: high - low], out=sums[1:])
        got = (sums[np.minimum(e, high) - low] - sums[s - low]) * _INVERSES[s - low]
        out[i:j] = mix(got + (e - s).astype(np.uint64))
        for k in np.flatnonzero(e - s > LONG_WORD):
            lowered = data[s[k] : e[k]].tobytes().lower()
            out[i + k] = int.from_bytes(hashlib.blake2b(lowered, digest_size=8).digest(), "little")
        i = j
    return out


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    m = len(hashes) - n + 1
    out = mix(hashes[:m] + np.uint64(n))
    for k in range(1, n):
        out = mix(out * _BASE + hashes[k : k + m])
    return out


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles, as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = split_words(column)
    runs = runs_of(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            part = np.sort(runs[a : b - n + 1])
            out.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        else:
            out.append(runs_of(words.hashes[a:b], b - a) if b > a else words.hashes[:0])
    return out


class HashTable:
    """Values for a few 64-bit hashes, looked up for very many.

    A bit filter of fixed size turns away nearly all hashes before the search.
    """

    BITS = 1 << 24

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = np.zeros(self.BITS, dtype=bool)
        bits[keys % np.uint64(self.BITS)] = True
        self.bits = np.packbits(bits, bitorder="little")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that the table holds, and their values."""
        at = np.flatnonzero(passes(self.bits, hashes, self.BITS))
        if not len(self.keys):
            return at[:0], self.values
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[place] == hashes[at]
        return at[same], self.values[place[same]]


def passes(bits: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Is the bit of each hash set in a little-endian filter of ``size`` bits (a power of two)?"""
    place = hashes & np.uint64(size - 1)
    return ((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).view(bool)
