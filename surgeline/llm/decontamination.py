"""Benchmark decontamination: find benchmark passages, also lightly edited ones, inside documents.

Texts are compared as words, without punctuation and letter case. A passage counts as leaked when
a window of the document turns into it with fewer than a fifth of its words edited.

- Such a window always shares a certain number of three-word runs with the item at nearly the same
  offsets, so item-sized windows are cut only where that happens.
- The CGK embedding walks through a window and, before each output step, advances or stays by a
  random bit that depends on the current word. Texts at a small edit distance then agree in most
  output positions: edit distance becomes Hamming distance.
- Windows and items are compared by bit-sampling hashes: each repetition has its own random walk
  and compares a few sampled positions. The number of repetitions follows from the target recall.
- Windows that agree with an item in a repetition are confirmed by their exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.words import PUNCTUATION_TABLE, as_bytes, mix, run_hashes, word_hashes

RUN_WORDS = 3
MIN_WORDS = 5
SAMPLED_POSITIONS = 3
#: Share of output positions in which texts at the allowed edit distance may differ, as measured
#: on random edits (tests check the recall that follows).
HAMMING_SHARE = 0.6
TARGET_RECALL = 0.99
BLOCK_WORDS = 2_000_000  # benchmark words compared in one pass over the documents


def repetitions(recall: float, differing: float = HAMMING_SHARE, sampled: int = SAMPLED_POSITIONS) -> int:
    """Repetitions after which a pair that differs in that share of positions has met with
    probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - differing) ** sampled))


def cgk_samples(windows: np.ndarray, lengths: np.ndarray, seeds: np.ndarray, sampled: int = SAMPLED_POSITIONS) -> np.ndarray:
    """Sampled positions of the CGK embeddings of ``windows`` (rows of word hashes, padded with 0),
    one hash for each window and repetition. The positions are drawn from the first ``lengths``
    outputs, so windows are comparable when their ``lengths`` are equal."""
    n, width = windows.shape
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
    draws = mix(seeds[:, None] + np.arange(1, sampled + 1, dtype=np.uint64))
    wanted = (draws[None] % lengths[:, None, None].astype(np.uint64)).astype(np.int64)
    rows, at = np.arange(n)[:, None], np.zeros((n, len(seeds)), np.int64)
    walk = np.zeros((width, n, len(seeds)), np.uint64)
    for step in range(width):
        walk[step] = word = padded[rows, at]
        at += (mix(word ^ (seeds + np.uint64(7919 * (step + 1)))) & np.uint64(1)).astype(np.int64)
    picked = walk[wanted, np.arange(n)[:, None, None], np.arange(len(seeds))[None, :, None]]
    return mix(picked + draws).sum(axis=2, dtype=np.uint64)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Fewest word insertions, deletions and replacements that turn ``a`` into some part of ``b``;
    ``most`` + 1 if there are more."""
    row = np.zeros(len(b) + 1, np.int64)
    steps = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        cost = np.minimum(row[:-1] + (b != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate(([i], cost)) - steps) + steps
        if row.min() > most:
            return most + 1
    return int(min(row.min(), most + 1))


class PassageFinder:
    """Finds the passages ``items`` (id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], recall: float = TARGET_RECALL, seed: int = 1):
        words = [(i, word_hashes((t or "").lower().encode(), PUNCTUATION_TABLE)) for i, t in items]
        words = [(i, w) for i, w in words if len(w) >= MIN_WORDS]
        self.ids, self.words = [i for i, _ in words], [w for _, w in words]
        self.seeds = mix(np.arange(1, repetitions(recall) + 1, dtype=np.uint64) + np.uint64(seed << 20))
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.edits = (self.lengths - 1) // 5  # fewer than a fifth of the words
        runs = [run_hashes(w, RUN_WORDS) for w in self.words]
        every = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.runs = every[order]
        self.run_item = np.concatenate([np.full(len(r), k) for k, r in enumerate(runs)] + [np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.run_offset = np.concatenate([np.arange(len(r)) for r in runs] + [np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.runs >> np.uint64(42)).astype(np.int64)] = True
        self.samples = np.concatenate([cgk_samples(w[None, :], self.lengths[k: k + 1], self.seeds) for k, w in enumerate(self.words)]
                                      + [np.zeros((0, len(self.seeds)), np.uint64)])

    def _windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and window starts with as many shared runs as an allowed edit distance leaves.

        n words have n - 2 runs of three, and an edit changes three at most. The shared runs lie at
        window starts that differ by the number of edits at most. A start is negative where the text
        begins inside the item."""
        runs = run_hashes(words, RUN_WORDS)
        at = np.flatnonzero(self.seen[(runs >> np.uint64(42)).astype(np.int64)])
        low, high = np.searchsorted(self.runs, runs[at]), np.searchsorted(self.runs, runs[at], side="right")
        count = high - low
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        item, start = self.run_item[entry], np.repeat(at, count) - self.run_offset[entry]
        place = np.sort((item << 40) + start + (1 << 20))
        most = self.edits[place >> 40]
        enough = self.lengths[place >> 40] - RUN_WORDS + 1 - RUN_WORDS * most
        shared = np.searchsorted(place, place + most, side="right") - np.searchsorted(place, place - most)
        place = np.unique(place[shared >= enough])
        return place >> 40, (place & ((1 << 40) - 1)) - (1 << 20)

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(number of the text, item id, first word, edited words, item words) of the best window
        of every item found."""
        if not len(self.words):
            return []
        hits = []  # text, item, start, the window, and the window with what stands around it
        for number, text in enumerate(texts):
            words = word_hashes(text.lower().encode(), PUNCTUATION_TABLE)
            if len(words) >= RUN_WORDS:
                for k, s in zip(*(x.tolist() for x in self._windows(words))):
                    hits.append((number, k, s, words[max(0, s): s + self.lengths[k]], words[max(0, s - self.edits[k]): s + self.lengths[k] + self.edits[k]]))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for begin in range(0, len(hits), 256):
            part = hits[begin: begin + 256]
            items = np.array([h[1] for h in part])
            windows = np.zeros((len(part), int(self.lengths[items].max())), np.uint64)
            for row, (_, _, s, window, _) in enumerate(part):
                front = max(0, -s)  # words of the item that the text lacks at its beginning stay 0
                windows[row, front: front + len(window)] = window
            near = (cgk_samples(windows, self.lengths[items], self.seeds) == self.samples[items]).any(axis=1)
            for row in np.flatnonzero(near):
                number, k, s, _, around = part[row]
                edits = edit_distance(self.words[k], around, int(self.edits[k]))
                if edits <= self.edits[k]:
                    here = edits, max(0, s)
                    best[number, k] = min(best.get((number, k), here), here)
        return [(number, self.ids[k], s, edits, int(self.lengths[k])) for (number, k), (edits, s) in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of a bounded number of words."""
    block, size = [], 0
    for item, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and size + len(text) // 4 > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text) // 4
    yield block


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", recall: float = TARGET_RECALL) -> DataFrame:
    """Find every benchmark item in every document.

    Returns one row for each document and item found in it: ``doc_id``, ``item_id``,
    ``first_word`` (place of the best window), ``edited_words`` and ``item_words``. Null and empty
    texts, on either side, match nothing, and so do items of fewer than five words. Equal items
    are reported each. Repeated documents are reported each. Other columns are ignored. The
    benchmark is the query set: it is sent to the executors in blocks of bounded size, each
    compared with all documents.
    """
    found = None
    for block in _blocks(benchmark, item_id_col, item_text_col):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(items.value, recall)
            for batch in batches:
                hits = finder.find([t.decode() for t in as_bytes(batch.column(1))])
                columns = list(zip(*hits)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.int32()) for c in columns[2:])],
                    names=["doc_id", "item_id", "first_word", "edited_words", "item_words"])

        part = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            search, "doc_id long, item_id long, first_word int, edited_words int, item_words int")
        found = part if found is None else found.unionByName(part)
    return found
