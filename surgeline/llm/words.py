"""Vectorised word and shingle hashes of UTF-8 texts.

A polynomial prefix sum over the bytes gives the 64-bit hash of every word, and of every word
beginning, without a Python loop over words. Equal words always have equal hashes; two different
words share one with a probability of about 2^-64.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20  # texts are hashed in pieces of about this size, cut between words
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


SPACE_TABLE = separator_table(WHITESPACE)
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION_TABLE = separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalising permutation)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                        for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def _pieces(text: bytes, separators: np.ndarray):
    """Cut ``text`` between words into pieces of about ``CHUNK_BYTES``."""
    if len(text) <= CHUNK_BYTES:
        yield text
        return
    cut = re.compile(b"[" + re.escape(bytes(np.flatnonzero(separators).tolist())) + b"]")
    start = 0
    while start < len(text):
        found = cut.search(text, min(start + CHUNK_BYTES, len(text)))
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def _hash_piece(text: bytes, separators: np.ndarray, prefixes: tuple[int, ...]) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(np.concatenate(([True], separators[data], [True])).view(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(start):
        return np.zeros((1 + len(prefixes), 0), np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    out = np.empty((1 + len(prefixes), len(start)), np.uint64)
    out[0] = mix((sums[end] - sums[start]) * inverse[start])
    for row, length in enumerate(prefixes, 1):
        stop = start + length
        long = stop < end
        out[row] = 0
        out[row, long] = mix((sums[stop[long]] - sums[start[long]]) * inverse[start[long]] + np.uint64(length))
    return out


def word_hashes(text: bytes, separators: np.ndarray = SPACE_TABLE) -> np.ndarray:
    """Hashes of the words of ``text`` in order, A-Z taken as a-z."""
    return word_and_prefix_hashes(text, (), separators)[0]


def word_and_prefix_hashes(text: bytes, prefixes: tuple[int, ...], separators: np.ndarray) -> np.ndarray:
    """Row 0: hashes of the words; row i: hashes of their first ``prefixes[i-1]`` bytes, 0 where a
    word is not longer than that."""
    parts = [_hash_piece(p, separators, prefixes) for p in _pieces(text.lower(), separators)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` successive words; fewer words make one run, none make none."""
    if not len(words):
        return words
    length = min(length, len(words))
    out = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k: len(words) - length + 1 + k]
    return mix(out)


def as_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
