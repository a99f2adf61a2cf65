"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary becomes a trie. Each node has a failure link, to the node reached after cutting off
the longest pieces at its front, and the number of pieces cut off on the way. A word is then read
once, byte by byte, with no backtracking: its count is the sum of the numbers on the links taken.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.byte_pieces import read_vocabulary
from surgeline.llm.words import as_bytes

CACHED_WORDS = 400_000  # word counts remembered by a worker before it starts afresh


class PieceCounter(dict):
    """Maps a word (bytes) to the number of its greedy longest-match pieces; remembers words. A
    word with a part that no piece matches counts as one unknown token."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.next: dict[int, int] = {}  # node * 256 + byte to node; the root is 0
        ends, parents = {0}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                step = node << 8 | byte
                if step not in self.next:
                    self.next[step] = len(parents)
                    parents.append((node, byte))
                node = self.next[step]
            ends.add(node)
        self.link, self.popped = [-1] * len(parents), [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if node in ends:
                self.link[node], self.popped[node] = 0, 1
                continue
            parent, byte = parents[node]
            back, popped = self.link[parent], self.popped[parent]
            while back >= 0 and (back << 8 | byte) not in self.next:
                popped += self.popped[back]
                back = self.link[back]
            if back >= 0:
                self.link[node], self.popped[node] = self.next[back << 8 | byte], popped

    def count(self, word: bytes) -> int:
        node = total = 0
        following, link, popped = self.next, self.link, self.popped
        for byte in word:
            while (step := following.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = step
        while node > 0:
            total += popped[node]
            node = link[node]
        return total if node == 0 else 1

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(b" " + word)
        return n


def piece_counts(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the word pieces of every text.

    Words are separated by ASCII white space and start with a space, as the vocabulary's
    word-starting pieces do. Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and
    ``n_tokens``; null and blank texts have none. ``vocabulary_path`` is a byte-level tokenizer
    file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``; its pieces (of fixed number) are
    sent to the executors. Repeated rows are counted each; other columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = set(vocabulary.special.values())
    pieces = docs.sparkSession.sparkContext.broadcast([p for i, p in vocabulary.pieces.items() if i not in special])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            words = [text.split() for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long")
