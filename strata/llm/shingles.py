"""Hashed words and word shingles of whole columns of text, computed on the column's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text makes a piece of its own.
PIECE = 4 << 20
U64 = np.uint64
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


#: A value for each byte; letters A-Z count as a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64))
BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


@cache
def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, U64)
    factors[0] = 1
    return np.cumprod(factors, dtype=U64)


def pieces(texts: pa.Array, most: int = PIECE) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of rows of at most ``most`` bytes each, with the first row's number."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < len(texts):
        stop = max(int(np.searchsorted(ends, done + most, "right")), start + 1)
        yield start, texts[start:stop]
        start, done = stop, int(ends[stop - 1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, lower-cased in A-Z, and where each text's words begin and end among them.

    Words lie between spaces and the control characters 9 to 13. A word's
    hash is its stretch of a running polynomial over all bytes, shifted to
    where the word starts. Nulls must have been replaced.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    size = max(PIECE, 1 << int(len(data)).bit_length())
    running = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, size)[: len(data)], out=running[1:])
    hashes = mixed((running[ends] - running[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A shorter text has one shingle, all of its words; a text without words has none.
    """
    for _, piece in pieces(texts):
        hashes, limits = word_hashes(piece)
        shingled = np.zeros(max(len(hashes) - words + 1, 0), U64)
        for i in range(words):
            shingled = mixed(shingled * U64(3) + hashes[i : len(hashes) - words + 1 + i])
        for start, stop in zip(limits[:-1], limits[1:], strict=True):
            if stop - start >= words:
                yield np.unique(shingled[start : stop - words + 1])
            elif stop > start:
                short = np.array([stop - start], U64)
                for i in range(start, stop):
                    short = mixed(short * U64(5) + hashes[i : i + 1])
                yield short
            else:
                yield np.zeros(0, U64)
