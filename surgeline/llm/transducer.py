"""Minimal acyclic transducer: a set of words in shared-prefix, shared-suffix form, each with an
output, stored flat so that it can be memory-mapped.

Every arc carries the number of words that sort before its branch; summed along a word's path they
give the word's rank, which finds its output.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterable

import numpy as np


def compile_transducer(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Compile (word, output) pairs; of repeated words the last counts."""
    entries = sorted(dict(entries).items())
    states: dict[tuple, int] = {}  # (final, arcs) to number: equal suffixes share a state
    accepted: list[int] = []  # words accepted from a state on

    def freeze(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = final, tuple(arcs)
        if key not in states:
            states[key] = len(accepted)
            accepted.append(final + sum(accepted[target] for _, target in arcs))
        return states[key]

    path: list[list] = [[False, []]]  # open states along the last word: final, arcs
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(final, arcs)))

    for word, _ in entries:
        shared = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(*path[0])

    final, keys, targets, before = [], [], [], []
    for state, (is_final, arcs) in enumerate(states):
        rank = int(is_final)
        for label, target in arcs:
            keys.append(state << 8 | label)
            targets.append(target)
            before.append(rank)
            rank += accepted[target]
        final.append(is_final)
    keys.append(2**32 - 1)  # greater than any other, so that a search always ends at a key
    outputs = [output for _, output in entries]
    ends = np.cumsum([0, *map(len, outputs)])
    tables = [np.array(t, np.uint32).tobytes() for t in (keys, final, targets, before, ends)]
    return struct.pack("<6I", root, *map(len, tables)) + b"".join(tables) + b"".join(outputs)


class Transducer:
    """A compiled transducer, memory-mapped from a file: workers on one machine share its pages."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes = struct.unpack_from("<6I", self.map)
        at, tables = struct.calcsize("<6I"), []
        for size in sizes:
            tables.append(np.frombuffer(self.map, np.uint32, size // 4, at))
            at += size
        self.keys, self.final, self.targets, self.before, self.ends = tables
        self.outputs = at

    def get(self, word: bytes) -> bytes | None:
        """The output of ``word``, or None."""
        return self.get_all([word])[0]

    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """The output of each word, or None. All words take their next arc together."""
        lengths = np.array([*map(len, words)], np.int64)
        starts, text = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        state, rank = np.full(len(words), self.root, np.uint32), np.zeros(len(words), np.int64)
        known, walking = np.ones(len(words), bool), np.arange(len(words))
        for k in range(lengths.max(initial=0)):
            walking = walking[lengths[walking] > k]
            if not len(walking):
                break
            key = state[walking] << np.uint32(8) | text[starts[walking] + k]
            arc = np.searchsorted(self.keys, key)
            found = self.keys[arc] == key
            known[walking[~found]] = False
            walking, arc = walking[found], arc[found]
            rank[walking] += self.before[arc]
            state[walking] = self.targets[arc]
        known &= self.final[state] > 0
        ends = np.append(self.ends, 0) + self.outputs  # a word beyond the last has a rank, but no output
        return [self.map[a:b] if ok else None for ok, a, b in zip(known.tolist(), ends[rank].tolist(), ends[rank + 1].tolist())]
